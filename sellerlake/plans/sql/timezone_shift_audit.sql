-- How often an order's UTC day differs from its business day, and which zone the order number's date prefix follows.
WITH o AS (
    SELECT order_sn, create_time,
        CAST(create_time AS DATE) AS d_utc,
        CAST((create_time AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS d_sp,
        CAST((create_time AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Singapore' AS DATE) AS d_sg
    FROM {{orders_silver}} AS s WHERE create_time IS NOT NULL
)
SELECT count(*) AS orders, count(*) FILTER (WHERE d_utc <> d_sp) AS shifted,
    CAST(round(CAST(count(*) FILTER (WHERE d_utc <> d_sp) AS DECIMAL(38, 12)) / count(*), 4) AS DECIMAL(20, 9)) AS shifted_share,
    count(*) FILTER (WHERE substr(order_sn, 1, 6) = strftime(d_utc, '%y%m%d')) AS prefix_utc,
    count(*) FILTER (WHERE substr(order_sn, 1, 6) = strftime(d_sp, '%y%m%d')) AS prefix_sao_paulo,
    count(*) FILTER (WHERE substr(order_sn, 1, 6) = strftime(d_sg, '%y%m%d')) AS prefix_singapore
FROM o
