-- Latest header per order, as plain SQL over the bronze order log.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_sn
        ORDER BY loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC
    ) AS rn
    FROM order_detail_raw
)
SELECT
    order_sn,
    json_extract_string(raw_data, '$.order_status') AS order_status,
    make_timestamp(CAST(json_extract_string(raw_data, '$.create_time') AS BIGINT) * 1000000) AS create_time,
    make_timestamp(CAST(json_extract_string(raw_data, '$.pay_time') AS BIGINT) * 1000000) AS pay_time,
    json_extract_string(raw_data, '$.payment_method') AS payment_method,
    json_extract_string(raw_data, '$.buyer_username') AS buyer_username,
    CAST(json_extract_string(raw_data, '$.total_amount') AS DECIMAL(18, 2)) AS total_amount,
    CAST(json_extract_string(raw_data, '$.actual_shipping_fee') AS DECIMAL(18, 2)) AS actual_shipping_fee,
    json_extract_string(raw_data, '$.shipping_carrier') AS shipping_carrier,
    extraction_date,
    loaded_at
FROM ranked
WHERE rn = 1
