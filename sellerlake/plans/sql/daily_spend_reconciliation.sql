-- Days whose shop-level spend and campaign sum differ by more than 1.00.
WITH camp AS (SELECT data, sum(gasto) AS total FROM {{campaign_ads_daily_silver}} AS c GROUP BY data),
days AS (
    SELECT s.data, CAST(coalesce(s.gasto, 0) AS DECIMAL(18, 2)) AS shop, CAST(coalesce(c.total, 0) AS DECIMAL(18, 2)) AS campaigns
    FROM {{shop_ads_daily_silver}} AS s LEFT JOIN camp c USING (data)
)
SELECT data, shop, campaigns, CAST(shop - campaigns AS DECIMAL(18, 2)) AS gap FROM days
WHERE abs(shop - campaigns) > 1.00
