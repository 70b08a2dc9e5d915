-- Latest shop-level ad reading per day with its typed metrics.
-- The key is read from the payload itself; the stored key column is not trusted.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY CAST(json_extract_string(raw_data, '$.date_iso') AS DATE)
        ORDER BY loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC) AS rn
    FROM ads_shop_daily_raw
)
SELECT
    CAST(json_extract_string(raw_data, '$.date_iso') AS DATE) AS data,
    CAST(json_extract_string(raw_data, '$.impression') AS BIGINT) AS impressoes,
    CAST(json_extract_string(raw_data, '$.clicks') AS BIGINT) AS cliques,
    CAST(json_extract_string(raw_data, '$.ctr') AS DECIMAL(20, 9)) AS ctr,
    CAST(json_extract_string(raw_data, '$.direct_order') AS BIGINT) AS pedidos_diretos,
    CAST(json_extract_string(raw_data, '$.broad_order') AS BIGINT) AS pedidos_amplos,
    CAST(json_extract_string(raw_data, '$.direct_item_sold') AS BIGINT) AS itens_diretos,
    CAST(json_extract_string(raw_data, '$.broad_item_sold') AS BIGINT) AS itens_amplos,
    CAST(json_extract_string(raw_data, '$.expense') AS DECIMAL(18, 2)) AS gasto,
    CAST(json_extract_string(raw_data, '$.direct_gmv') AS DECIMAL(18, 2)) AS gmv_direto,
    CAST(json_extract_string(raw_data, '$.broad_gmv') AS DECIMAL(18, 2)) AS gmv_amplo,
    CAST(json_extract_string(raw_data, '$.direct_roas') AS DECIMAL(20, 9)) AS roas_direto,
    CAST(json_extract_string(raw_data, '$.broad_roas') AS DECIMAL(20, 9)) AS roas_amplo,
    CAST(json_extract_string(raw_data, '$.direct_conversions') AS DECIMAL(20, 9)) AS conversao_direta,
    CAST(json_extract_string(raw_data, '$.broad_conversions') AS DECIMAL(20, 9)) AS conversao_ampla,
    CAST(json_extract_string(raw_data, '$.cost_per_conversion') AS DECIMAL(20, 9)) AS custo_por_conversao,
    extraction_date,
    loaded_at
FROM ranked
WHERE rn = 1
