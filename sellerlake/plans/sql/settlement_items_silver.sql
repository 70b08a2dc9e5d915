-- Lines of each order's latest settlement, with line totals and line GMV.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_sn
        ORDER BY loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC
    ) AS rn
    FROM escrow_raw
),
latest AS (SELECT * FROM ranked WHERE rn = 1),
lines AS (
    SELECT order_sn, pos, json_extract(raw_data, '$.order_income.items[' || pos || ']') AS item
    FROM latest,
         LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(raw_data, '$.order_income.items'), 0) AS BIGINT))) AS pos)
),
typed AS (
    SELECT order_sn, CAST(pos AS INTEGER) AS pos,
        CAST(json_extract_string(item, '$.item_id') AS BIGINT) AS item_id,
        nullif(CAST(json_extract_string(item, '$.model_id') AS BIGINT), 0) AS model_id,
        CASE WHEN trim(json_extract_string(item, '$.model_sku'), ' ') <> '' THEN json_extract_string(item, '$.model_sku') END AS model_sku,
        CAST(json_extract_string(item, '$.quantity_purchased') AS BIGINT) AS quantity_purchased,
        CAST(json_extract_string(item, '$.original_price') AS DECIMAL(18, 2)) AS preco_original_linha,
        CAST(json_extract_string(item, '$.discounted_price') AS DECIMAL(18, 2)) AS preco_desconto_linha,
        CAST(json_extract_string(item, '$.seller_discount') AS DECIMAL(18, 2)) AS desconto_vendedor,
        CAST(json_extract_string(item, '$.discount_from_voucher_seller') AS DECIMAL(18, 2)) AS cupom_vendedor,
        CAST(json_extract_string(item, '$.discount_from_voucher_shopee') AS DECIMAL(18, 2)) AS cupom_shopee
    FROM lines
)
SELECT *, CAST(preco_desconto_linha - cupom_vendedor AS DECIMAL(18, 2)) AS gmv_item FROM typed
