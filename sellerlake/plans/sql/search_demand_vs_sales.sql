WITH lines AS (
    SELECT item_id, quantity_purchased,
           CAST(timezone('America/Sao_Paulo', timezone('UTC', CAST(o.create_time AS TIMESTAMP))) AS DATE) AS sold
    FROM {{order_items_silver}} JOIN {{orders_silver}} AS o USING (order_sn)
    WHERE o.order_status <> 'CANCELLED'
),
items AS (
    SELECT DISTINCT palavra, data_snapshot, item_id FROM {{keywords_silver}}
),
sales AS (
    SELECT i.palavra, i.data_snapshot, count(DISTINCT i.item_id) AS itens, count(DISTINCT l.item_id) AS itens_vendidos,
           CAST(coalesce(sum(l.quantity_purchased), 0) AS BIGINT) AS unidades
    FROM items i LEFT JOIN lines l ON l.item_id = i.item_id AND l.sold BETWEEN i.data_snapshot - 30 AND i.data_snapshot - 1
    GROUP BY ALL
)
SELECT t.palavra, t.data_snapshot, t.volume_busca, s.itens, s.itens_vendidos, s.unidades
FROM {{term_volume}} AS t
JOIN sales s ON s.palavra IS NOT DISTINCT FROM t.palavra AND s.data_snapshot IS NOT DISTINCT FROM t.data_snapshot
