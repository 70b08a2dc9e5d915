-- GMV-weighted take rate per business month of creation, over orders not cancelled.
SELECT
    CAST(date_trunc('month', (create_time AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') AS DATE) AS month,
    CAST(sum(gmv_item) AS DECIMAL(18, 2)) AS gmv,
    CAST(sum(receita_bruta) AS DECIMAL(18, 2)) AS payout,
    CAST(CASE WHEN sum(gmv_item) <> 0 THEN round(1 - CAST(sum(receita_bruta) AS DECIMAL(38, 10)) / sum(gmv_item), 4) END
         AS DECIMAL(20, 9)) AS take_rate
FROM {{order_line_facts}} AS lines
WHERE order_status IS NOT NULL AND order_status <> 'CANCELLED' AND gmv_item IS NOT NULL AND receita_bruta IS NOT NULL
GROUP BY 1
