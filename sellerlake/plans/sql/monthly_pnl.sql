-- Monthly profit and loss as of the newest order load: margin of paid orders less shop ad spend and expenses.
WITH lines AS (SELECT * FROM {{order_line_facts}} AS l),
paid AS (
    SELECT CAST(date_trunc('month', (pay_time AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') AS DATE) AS month, *
    FROM lines WHERE pay_time IS NOT NULL AND order_status IS NOT NULL AND order_status <> 'CANCELLED'
),
sales AS (
    SELECT month,
        coalesce(sum(receita_bruta), 0) - coalesce(sum(gmv_item - receita_liquida), 0) - coalesce(sum(cmv_total), 0) AS m,
        count(*) FILTER (WHERE cmv_total IS NULL) AS missing
    FROM paid GROUP BY month
),
ads AS (SELECT CAST(date_trunc('month', data) AS DATE) AS month, sum(gasto) AS spend FROM {{shop_ads_daily_silver}} AS s GROUP BY 1),
exp AS (SELECT CAST(date_trunc('month', competencia) AS DATE) AS month, sum(valor) AS total FROM {{operating_expenses}} AS e GROUP BY 1),
last_month AS (
    SELECT CAST(date_trunc('month', (max(loaded_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo') AS DATE) AS hi
    FROM order_detail_raw
),
first_month AS (SELECT min(month) AS lo FROM (SELECT month FROM sales UNION ALL SELECT month FROM ads UNION ALL SELECT month FROM exp)),
cal AS (
    SELECT CAST(unnest(generate_series(lo, greatest(lo, hi), INTERVAL 1 MONTH)) AS DATE) AS month FROM first_month, last_month
),
rows AS (
    SELECT cal.month,
        CAST(CASE WHEN sales.missing > 0 THEN NULL ELSE coalesce(sales.m, 0) END AS DECIMAL(18, 2)) AS margin,
        CAST(coalesce(ads.spend, 0) AS DECIMAL(18, 2)) AS ad_spend,
        CAST(exp.total AS DECIMAL(18, 2)) AS expenses
    FROM cal LEFT JOIN sales USING (month) LEFT JOIN ads USING (month) LEFT JOIN exp USING (month)
    WHERE cal.month <= (SELECT hi FROM last_month)
)
SELECT *, CAST(margin - ad_spend - expenses AS DECIMAL(18, 2)) AS result FROM rows
