WITH claimed AS (
    SELECT item_id, data, count(DISTINCT campaign_id) AS campanhas, coalesce(sum(valor_pedidos_diretos), 0) AS unidades_anuncio
    FROM {{ad_facts}}
    WHERE qtd_itens = 1 AND item_id IS NOT NULL
    GROUP BY ALL
),
lines AS (
    SELECT item_id, quantity_purchased,
           CAST(timezone('America/Sao_Paulo', timezone('UTC', CAST(o.create_time AS TIMESTAMP))) AS DATE) AS sold
    FROM {{order_items_silver}} JOIN {{orders_silver}} AS o USING (order_sn)
)
SELECT c.item_id, c.data, campanhas, unidades_anuncio, CAST(coalesce(sum(quantity_purchased), 0) AS BIGINT) AS unidades_vendidas,
       unidades_anuncio > coalesce(sum(quantity_purchased), 0) AS excede
FROM claimed c LEFT JOIN lines l ON l.item_id = c.item_id AND l.sold BETWEEN c.data AND c.data + 7
GROUP BY c.item_id, c.data, campanhas, unidades_anuncio
