WITH sold AS (
    SELECT DISTINCT order_sn, item_id
    FROM {{order_items_silver}} JOIN {{orders_silver}} AS o USING (order_sn)
    WHERE item_id IS NOT NULL AND o.order_status <> 'CANCELLED'
),
alone AS (SELECT item_id, count(*) AS n FROM sold GROUP BY item_id),
pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pedidos
    FROM sold a JOIN sold b ON a.order_sn = b.order_sn AND a.item_id < b.item_id
    GROUP BY ALL
)
SELECT item_a, item_b, pedidos, a.n AS pedidos_a, b.n AS pedidos_b,
       CAST(pedidos AS DOUBLE) * (SELECT count(DISTINCT order_sn) FROM sold) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN alone a ON a.item_id = item_a JOIN alone b ON b.item_id = item_b
