WITH readings AS (
    SELECT order_sn, json_extract_string(raw_data, '$.order_status') AS order_status, loaded_at, extraction_date, raw_data
    FROM order_detail_raw
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_sn ORDER BY loaded_at NULLS FIRST, extraction_date NULLS FIRST, raw_data NULLS FIRST) AS n
    FROM readings
),
turned AS (
    SELECT * FROM numbered
    QUALIFY n = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_sn ORDER BY n)
)
SELECT order_sn, row_number() OVER w AS seq, order_status, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM turned
WINDOW w AS (PARTITION BY order_sn ORDER BY n)
