-- Distinct orders and GMV of lines paid up to the newest order load, by business month of payment.
SELECT
    CAST(date_trunc('month', (pay_time AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') AS DATE) AS month,
    count(DISTINCT order_sn) AS orders,
    CAST(sum(gmv_item) AS DECIMAL(18, 2)) AS gmv,
    count(*) FILTER (WHERE gmv_item IS NULL) AS lines_without_gmv
FROM {{order_line_facts}} AS lines
WHERE pay_time IS NOT NULL AND pay_time <= (SELECT max(loaded_at) FROM order_detail_raw)
GROUP BY 1
