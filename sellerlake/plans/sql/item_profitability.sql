-- Per item and business month: units, GMV, payout and margin of sales beside the spend of its single-item campaigns.
WITH sales AS (
    SELECT item_id,
        CAST(date_trunc('month', (create_time AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') AS DATE) AS month,
        sum(quantity_purchased) AS units, sum(gmv_item) AS gmv, sum(receita_bruta) AS payout,
        CASE WHEN count(*) FILTER (WHERE margem_item IS NULL) = 0 THEN sum(margem_item) END AS margin
    FROM {{order_line_facts}} AS l
    WHERE order_status IS NULL OR order_status <> 'CANCELLED'
    GROUP BY 1, 2
),
spend AS (
    SELECT item_id, CAST(date_trunc('month', data) AS DATE) AS month, sum(gasto) AS ad_spend
    FROM {{ad_facts}} AS a WHERE qtd_itens = 1 GROUP BY 1, 2
)
SELECT coalesce(s.item_id, a.item_id) AS item_id, coalesce(s.month, a.month) AS month,
    CAST(coalesce(s.units, 0) AS BIGINT) AS units,
    CAST(coalesce(s.gmv, 0) AS DECIMAL(18, 2)) AS gmv,
    CAST(coalesce(s.payout, 0) AS DECIMAL(18, 2)) AS payout,
    CAST(s.margin AS DECIMAL(18, 2)) AS margin,
    CAST(coalesce(a.ad_spend, 0) AS DECIMAL(18, 2)) AS ad_spend
FROM sales s FULL OUTER JOIN spend a ON s.item_id IS NOT DISTINCT FROM a.item_id AND s.month IS NOT DISTINCT FROM a.month
