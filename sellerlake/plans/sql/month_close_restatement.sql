WITH months AS (
    SELECT order_sn, CAST(date_trunc('month', timezone('America/Sao_Paulo', timezone('UTC', CAST(create_time AS TIMESTAMP)))) AS DATE) AS mes
    FROM {{orders_silver}}
    WHERE create_time IS NOT NULL
),
limits AS (
    SELECT order_sn, mes, 'fechamento' AS estado, timezone('UTC', timezone('America/Sao_Paulo', CAST(mes + INTERVAL 1 MONTH AS TIMESTAMP))) AS closes FROM months
    UNION ALL
    SELECT order_sn, mes, 'atual', NULL FROM months
),
orders AS (
    SELECT l.*, json_extract_string(raw_data, '$.order_status') AS order_status
    FROM limits l JOIN order_detail_raw r ON r.order_sn = l.order_sn AND (estado = 'atual' OR CAST(r.loaded_at AS TIMESTAMP) < closes)
    QUALIFY row_number() OVER (PARTITION BY l.order_sn, estado ORDER BY loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC) = 1
),
settled AS (
    SELECT l.order_sn, estado, raw_data
    FROM limits l JOIN escrow_raw r ON r.order_sn = l.order_sn AND (estado = 'atual' OR CAST(r.loaded_at AS TIMESTAMP) < closes)
    QUALIFY row_number() OVER (PARTITION BY l.order_sn, estado ORDER BY loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC) = 1
),
paid AS (
    SELECT order_sn, estado, CAST(json_extract_string(raw_data, '$.order_income.escrow_amount') AS DECIMAL(18, 2)) AS repasse,
           (SELECT sum(CAST(json_extract_string(item, '$.discounted_price') AS DECIMAL(18, 2)) - CAST(json_extract_string(item, '$.discount_from_voucher_seller') AS DECIMAL(18, 2)))
            FROM (SELECT unnest(json_extract(raw_data, '$.order_income.items[*]')) AS item)) AS gmv
    FROM settled
),
counted AS (
    SELECT o.order_sn, o.estado, gmv, repasse FROM orders o LEFT JOIN paid p ON p.order_sn = o.order_sn AND p.estado = o.estado
    WHERE o.order_status <> 'CANCELLED'
)
SELECT mes,
       count(c.order_sn) FILTER (estado = 'fechamento') AS pedidos_fechamento,
       coalesce(sum(gmv) FILTER (estado = 'fechamento'), 0) AS gmv_fechamento,
       coalesce(sum(repasse) FILTER (estado = 'fechamento'), 0) AS repasse_fechamento,
       count(c.order_sn) FILTER (estado = 'atual') AS pedidos_atual,
       coalesce(sum(gmv) FILTER (estado = 'atual'), 0) AS gmv_atual,
       coalesce(sum(repasse) FILTER (estado = 'atual'), 0) AS repasse_atual
FROM months LEFT JOIN counted c USING (order_sn)
GROUP BY mes
