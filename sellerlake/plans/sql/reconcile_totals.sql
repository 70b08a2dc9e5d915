-- Shop-level spend against the campaign sum over the whole period, with a 1.00 tolerance.
WITH t AS (
    SELECT (SELECT coalesce(sum(gasto), 0) FROM {{shop_ads_daily_silver}} AS s) AS shop,
           (SELECT coalesce(sum(gasto), 0) FROM {{campaign_ads_daily_silver}} AS c) AS campaigns
)
SELECT CAST(shop AS DECIMAL(18, 2)) AS shop, CAST(campaigns AS DECIMAL(18, 2)) AS campaigns,
    CAST(campaigns - shop AS DECIMAL(18, 2)) AS gap,
    CASE WHEN abs(campaigns - shop) <= 1.00 THEN 'match' WHEN campaigns - shop < -1.00 THEN 'campaigns_lower'
         ELSE 'campaigns_higher' END AS verdict
FROM t
