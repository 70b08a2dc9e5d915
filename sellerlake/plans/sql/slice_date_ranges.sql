WITH campaign_days AS (SELECT campaign_id, data FROM {{campaign_ads_daily_silver}}),
shop_days AS (SELECT data FROM {{shop_ads_daily_silver}}),
settings AS (
    SELECT CAST(json_extract_string(raw_data, '$.campaign_id') AS BIGINT) AS campaign_id,
           CAST(json_extract_string(raw_data, '$.common_info.campaign_duration.start_time') AS BIGINT) AS starts,
           nullif(CAST(json_extract_string(raw_data, '$.common_info.campaign_duration.end_time') AS BIGINT), 0) AS ends
    FROM ads_campaign_setting_raw
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC NULLS LAST) = 1
),
periods AS (
    SELECT CAST(NULL AS BIGINT) AS campaign_id, min(data) AS first, max(data) AS last FROM shop_days
    UNION ALL
    SELECT campaign_id, CAST(make_timestamp((starts - 10800) * 1000000) AS DATE),
           least(CAST(make_timestamp((ends - 10800) * 1000000) AS DATE), (SELECT max(data) FROM campaign_days))
    FROM settings
    WHERE campaign_id IS NOT NULL
),
expected AS (
    SELECT campaign_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS dia FROM periods
),
missing AS (
    SELECT campaign_id, dia, dia - CAST(row_number() OVER (PARTITION BY campaign_id ORDER BY dia) AS INTEGER) AS run
    FROM expected e
    WHERE NOT EXISTS (SELECT 1 FROM shop_days s WHERE e.campaign_id IS NULL AND s.data = e.dia)
      AND NOT EXISTS (SELECT 1 FROM campaign_days c WHERE c.campaign_id = e.campaign_id AND c.data = e.dia)
),
placed AS (
    SELECT campaign_id, dia, run, (row_number() OVER (PARTITION BY campaign_id, run ORDER BY dia) - 1) // 30 AS part FROM missing
)
SELECT campaign_id, min(dia) AS inicio, max(dia) AS fim, CAST(count(*) AS INTEGER) AS dias
FROM placed
GROUP BY campaign_id, run, part
