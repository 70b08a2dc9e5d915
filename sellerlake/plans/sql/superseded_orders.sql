WITH readings AS (
    SELECT order_sn, json_extract_string(raw_data, '$.order_status') AS order_status, loaded_at, extraction_date, raw_data,
           make_timestamp(CAST(json_extract_string(raw_data, '$.update_time') AS BIGINT) * 1000000) AS updated
    FROM order_detail_raw
),
shown AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY order_sn ORDER BY loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC NULLS LAST) = 1
),
best AS (
    SELECT * FROM readings WHERE updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_sn ORDER BY updated DESC, loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC NULLS LAST
    ) = 1
)
SELECT s.order_sn, s.order_status, s.updated AS atualizado_em, b.order_status AS status_novo, b.updated AS atualizado_em_novo,
       b.loaded_at AS lido_em, s.order_status IS DISTINCT FROM b.order_status AS muda_status
FROM shown s JOIN best b ON s.order_sn = b.order_sn AND b.updated > s.updated
