-- Lines of each order's latest version, one row per element of its item list.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_sn
        ORDER BY loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC
    ) AS rn
    FROM order_detail_raw
),
latest AS (SELECT * FROM ranked WHERE rn = 1),
lines AS (
    SELECT order_sn, extraction_date, loaded_at, pos,
           json_extract(raw_data, '$.item_list[' || pos || ']') AS item
    FROM latest,
         LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(raw_data, '$.item_list'), 0) AS BIGINT))) AS pos)
),
typed AS (
    SELECT order_sn, CAST(pos AS INTEGER) AS pos,
        CAST(json_extract_string(item, '$.item_id') AS BIGINT) AS item_id,
        CAST(json_extract_string(item, '$.model_id') AS BIGINT) AS model_id,
        json_extract_string(item, '$.item_sku') AS item_sku,
        json_extract_string(item, '$.item_name') AS item_name,
        CASE WHEN trim(json_extract_string(item, '$.model_sku'), ' ') <> '' THEN json_extract_string(item, '$.model_sku') END AS model_sku,
        CASE WHEN trim(json_extract_string(item, '$.model_name'), ' ') <> '' THEN json_extract_string(item, '$.model_name') END AS model_name,
        CAST(json_extract_string(item, '$.model_quantity_purchased') AS BIGINT) AS quantity_purchased,
        CAST(json_extract_string(item, '$.model_original_price') AS DECIMAL(18, 2)) AS preco_tabela,
        CAST(json_extract_string(item, '$.model_discounted_price') AS DECIMAL(18, 2)) AS discounted_price,
        extraction_date, loaded_at
    FROM lines
)
SELECT order_sn, pos, item_id, model_id, item_sku, item_name, model_sku, model_name,
       coalesce(model_sku, nullif(item_sku, '')) AS sku_custo,
       quantity_purchased, preco_tabela, discounted_price, extraction_date, loaded_at
FROM typed
