-- Latest reading per campaign and day, with its attributes and typed metrics.
-- The key is read from the payload itself; the stored key column is not trusted.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY CAST(json_extract_string(raw_data, '$.campaign_id') AS BIGINT), CAST(json_extract_string(raw_data, '$.date_iso') AS DATE)
        ORDER BY loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC) AS rn
    FROM ads_campaign_daily_raw
)
SELECT
    CAST(json_extract_string(raw_data, '$.campaign_id') AS BIGINT) AS campaign_id,
    CAST(json_extract_string(raw_data, '$.date_iso') AS DATE) AS data,
    json_extract_string(raw_data, '$.ad_name') AS nome_anuncio,
    json_extract_string(raw_data, '$.ad_type') AS tipo_anuncio,
    json_extract_string(raw_data, '$.campaign_placement') AS posicionamento,
    CAST(json_extract_string(raw_data, '$.impression') AS BIGINT) AS impressoes,
    CAST(json_extract_string(raw_data, '$.clicks') AS BIGINT) AS cliques,
    CAST(json_extract_string(raw_data, '$.ctr') AS DECIMAL(20, 9)) AS ctr,
    CAST(json_extract_string(raw_data, '$.expense') AS DECIMAL(18, 2)) AS gasto,
    CAST(json_extract_string(raw_data, '$.cpc') AS DECIMAL(20, 9)) AS custo_por_clique,
    CAST(json_extract_string(raw_data, '$.cr') AS DECIMAL(20, 9)) AS taxa_conversao,
    CAST(json_extract_string(raw_data, '$.cpdc') AS DECIMAL(20, 9)) AS custo_por_conversao_direta,
    CAST(json_extract_string(raw_data, '$.direct_order') AS BIGINT) AS pedidos_diretos,
    CAST(json_extract_string(raw_data, '$.direct_gmv') AS DECIMAL(18, 2)) AS gmv_direto,
    CAST(json_extract_string(raw_data, '$.direct_roi') AS DECIMAL(20, 9)) AS roi_direto,
    CAST(json_extract_string(raw_data, '$.direct_cir') AS DECIMAL(20, 9)) AS cir_direto,
    CAST(json_extract_string(raw_data, '$.broad_order') AS BIGINT) AS pedidos_amplos,
    CAST(json_extract_string(raw_data, '$.broad_gmv') AS DECIMAL(18, 2)) AS gmv_amplo,
    CAST(json_extract_string(raw_data, '$.broad_roi') AS DECIMAL(20, 9)) AS roi_amplo,
    CAST(json_extract_string(raw_data, '$.broad_cir') AS DECIMAL(20, 9)) AS cir_amplo,
    CAST(json_extract_string(raw_data, '$.direct_order_amount') AS DECIMAL(20, 9)) AS valor_pedidos_diretos,
    CAST(json_extract_string(raw_data, '$.broad_order_amount') AS DECIMAL(20, 9)) AS valor_pedidos_amplos,
    extraction_date,
    loaded_at
FROM ranked
WHERE rn = 1
