-- Campaign ids with performance (a), with settings (b), or both, with the size of each side.
WITH a AS (SELECT DISTINCT campaign_id FROM {{campaign_ads_daily_silver}} AS d WHERE campaign_id IS NOT NULL),
b AS (SELECT DISTINCT campaign_id FROM {{campaign_settings_silver}} AS s WHERE campaign_id IS NOT NULL),
ids AS (
    SELECT coalesce(a.campaign_id, b.campaign_id) AS campaign_id,
        CASE WHEN a.campaign_id IS NOT NULL AND b.campaign_id IS NOT NULL THEN 'both'
             WHEN a.campaign_id IS NOT NULL THEN 'only_a' ELSE 'only_b' END AS side
    FROM a FULL OUTER JOIN b ON a.campaign_id = b.campaign_id
)
SELECT campaign_id, side, count(*) OVER (PARTITION BY side) AS side_count FROM ids
