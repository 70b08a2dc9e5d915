WITH read AS (
    SELECT CAST(json_extract_string(raw_data, '$.campaign_id') AS BIGINT) AS campaign_id, loaded_at, extraction_date, raw_data
    FROM ads_campaign_setting_raw
    WHERE loaded_at IS NOT NULL
)
SELECT a.campaign_id, a.data, a.gasto,
       json_extract_string(s.raw_data, '$.common_info.campaign_status') AS status,
       CAST(json_extract_string(s.raw_data, '$.common_info.campaign_budget') AS DECIMAL(18, 2)) AS orcamento,
       CAST(json_extract_string(s.raw_data, '$.auto_bidding_info.roas_target') AS DECIMAL(20, 9)) AS meta_roas,
       s.loaded_at AS lido_em
FROM {{campaign_ads_daily_silver}} AS a
LEFT JOIN read AS s
    ON s.campaign_id = a.campaign_id
    AND CAST(s.loaded_at AS TIMESTAMP) < timezone('UTC', timezone('America/Sao_Paulo', CAST(a.data + 1 AS TIMESTAMP)))
QUALIFY row_number() OVER (
    PARTITION BY a.campaign_id, a.data ORDER BY s.loaded_at DESC NULLS LAST, s.extraction_date DESC NULLS LAST, s.raw_data DESC NULLS LAST
) = 1
