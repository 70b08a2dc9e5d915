WITH readings AS (
    SELECT CAST(json_extract_string(raw_data, '$.campaign_id') AS BIGINT) AS campaign_id,
           CAST(json_extract_string(raw_data, '$.date_iso') AS DATE) AS data,
           CAST(json_extract_string(raw_data, '$.broad_gmv') AS DECIMAL(18, 2)) AS gmv, loaded_at, extraction_date, raw_data
    FROM ads_campaign_daily_raw
    WHERE loaded_at IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY campaign_id, data ORDER BY loaded_at, extraction_date NULLS FIRST, raw_data) AS n
    FROM readings
),
final AS (
    SELECT * FROM numbered QUALIFY n = max(n) OVER (PARTITION BY campaign_id, data)
),
settled AS (
    SELECT f.campaign_id, f.data, f.gmv, coalesce(max(r.n), 0) + 1 AS n
    FROM final f
    LEFT JOIN numbered r
        ON r.campaign_id IS NOT DISTINCT FROM f.campaign_id AND r.data IS NOT DISTINCT FROM f.data AND r.gmv IS DISTINCT FROM f.gmv
    GROUP BY ALL
),
delays AS (
    SELECT date_diff('day', s.data, CAST(r.loaded_at AS DATE)) AS dias, s.gmv
    FROM settled s
    JOIN numbered r ON r.campaign_id IS NOT DISTINCT FROM s.campaign_id AND r.data IS NOT DISTINCT FROM s.data AND r.n = s.n
)
SELECT dias, count(*) AS campanha_dias, sum(coalesce(gmv, 0)) AS gmv_amplo, sum(count(*)) OVER (ORDER BY dias) AS acumulado
FROM delays
GROUP BY dias
