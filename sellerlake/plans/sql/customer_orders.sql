-- Each buyer's orders numbered by creation time; the first is new, later ones returning.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_sn
        ORDER BY loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC
    ) AS rn
    FROM order_detail_raw
),
orders AS (
    SELECT order_sn,
           json_extract_string(raw_data, '$.buyer_username') AS buyer_username,
           CAST(json_extract_string(raw_data, '$.create_time') AS BIGINT) AS created
    FROM ranked WHERE rn = 1
),
numbered AS (
    SELECT order_sn, buyer_username,
           CAST(row_number() OVER (PARTITION BY buyer_username ORDER BY created ASC NULLS LAST, order_sn ASC) AS INTEGER)
               AS order_sequence_number
    FROM orders WHERE buyer_username IS NOT NULL
)
SELECT *, CASE WHEN order_sequence_number = 1 THEN 'Novo' ELSE 'Recorrente' END AS customer_type FROM numbered
