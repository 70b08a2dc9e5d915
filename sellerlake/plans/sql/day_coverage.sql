-- Expected, present, zero-spend and missing days of the shop-level series over its own span.
WITH s AS (SELECT * FROM {{shop_ads_daily_silver}} AS d WHERE data IS NOT NULL),
span AS (SELECT min(data) AS lo, max(data) AS hi FROM s),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
present AS (SELECT DISTINCT data FROM s)
SELECT
    CAST((SELECT count(*) FROM cal) AS BIGINT) AS expected_days,
    CAST((SELECT count(*) FROM present) AS BIGINT) AS present_days,
    CAST((SELECT count(DISTINCT data) FROM s WHERE gasto = 0) AS BIGINT) AS zero_spend_days,
    CAST((SELECT count(*) FROM cal WHERE d NOT IN (SELECT data FROM present)) AS BIGINT) AS missing_days,
    (SELECT min(d) FROM cal WHERE d NOT IN (SELECT data FROM present)) AS first_missing
