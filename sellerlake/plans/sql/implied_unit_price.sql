-- Direct GMV per attributed unit per campaign with an advertised item, beside the item's real prices.
WITH camp AS (
    SELECT campaign_id, max(item_id) AS item_id, sum(gmv_direto) AS gmv_direto, sum(valor_pedidos_diretos) AS units
    FROM {{ad_facts}} AS a WHERE item_id IS NOT NULL GROUP BY campaign_id
),
open_orders AS (SELECT order_sn FROM {{orders_silver}} AS o WHERE order_status IS NULL OR order_status <> 'CANCELLED'),
sold AS (
    SELECT item_id, min(discounted_price) AS min_price, max(discounted_price) AS max_price,
        CAST(round(CAST(sum(quantity_purchased) AS DECIMAL(38, 12)) / count(DISTINCT order_sn), 2) AS DECIMAL(18, 2)) AS units_per_order
    FROM {{order_items_silver}} AS i WHERE order_sn IN (SELECT order_sn FROM open_orders) GROUP BY item_id
)
SELECT c.campaign_id, c.item_id, CAST(c.gmv_direto AS DECIMAL(18, 2)) AS gmv_direto, CAST(c.units AS DECIMAL(20, 9)) AS units,
    CAST(CASE WHEN c.units <> 0 THEN round(CAST(c.gmv_direto AS DECIMAL(38, 12)) / c.units, 2) END AS DECIMAL(18, 2)) AS implied_price,
    s.min_price, s.max_price, s.units_per_order
FROM camp c LEFT JOIN sold s ON s.item_id = c.item_id
