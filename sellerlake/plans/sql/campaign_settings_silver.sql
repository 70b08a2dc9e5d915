-- Latest settings per campaign: first advertised item, item count, budget, ROAS target and start time.
-- The key is read from the payload itself; the stored key column is not trusted.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY CAST(json_extract_string(raw_data, '$.campaign_id') AS BIGINT)
        ORDER BY loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC) AS rn
    FROM ads_campaign_setting_raw
)
SELECT
    CAST(json_extract_string(raw_data, '$.campaign_id') AS BIGINT) AS campaign_id,
    json_extract_string(raw_data, '$.common_info.ad_name') AS nome_anuncio,
    json_extract_string(raw_data, '$.common_info.ad_type') AS tipo_anuncio,
    json_extract_string(raw_data, '$.common_info.campaign_status') AS status,
    json_extract_string(raw_data, '$.common_info.bidding_method') AS metodo_lance,
    json_extract_string(raw_data, '$.common_info.campaign_placement') AS posicionamento,
    CAST(json_extract_string(raw_data, '$.common_info.campaign_budget') AS DECIMAL(18, 2)) AS orcamento,
    CAST(json_extract_string(raw_data, '$.common_info.item_id_list[0]') AS BIGINT) AS item_id,
    CAST(json_array_length(raw_data, '$.common_info.item_id_list') AS INTEGER) AS qtd_itens,
    make_timestamp(CAST(json_extract_string(raw_data, '$.common_info.campaign_duration.start_time') AS BIGINT) * 1000000) AS inicio,
    CAST(json_extract_string(raw_data, '$.auto_bidding_info.roas_target') AS DECIMAL(20, 9)) AS meta_roas,
    extraction_date,
    loaded_at
FROM ranked
WHERE rn = 1
