WITH readings AS (
    SELECT order_sn, json_extract_string(raw_data, '$.order_status') AS order_status, extraction_date, raw_data, loaded_at,
           CAST(timezone('America/Sao_Paulo', timezone('UTC', CAST(loaded_at AS TIMESTAMP))) AS DATE) AS loaded_on
    FROM order_detail_raw
    WHERE loaded_at IS NOT NULL
),
days AS (
    SELECT CAST(unnest(generate_series(min(loaded_on), max(loaded_on), INTERVAL 1 DAY)) AS DATE) AS dia FROM readings
),
standing AS (
    SELECT dia, order_sn, order_status
    FROM days JOIN readings ON loaded_on <= dia
    QUALIFY row_number() OVER (
        PARTITION BY dia, order_sn ORDER BY loaded_at DESC, extraction_date DESC NULLS LAST, raw_data DESC NULLS LAST
    ) = 1
)
SELECT dia, order_status, count(*) AS pedidos FROM standing GROUP BY ALL
