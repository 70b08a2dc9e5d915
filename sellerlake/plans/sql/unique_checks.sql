-- Non-null values repeated in the order, settlement and shop-day keys of the silver views.
SELECT 'orders.order_sn' AS "check", order_sn AS value, count(*) AS occurrences
FROM {{orders_silver}} AS o WHERE order_sn IS NOT NULL GROUP BY order_sn HAVING count(*) > 1
UNION ALL
SELECT 'settlements.order_sn', order_sn, count(*)
FROM {{settlements_silver}} AS s WHERE order_sn IS NOT NULL GROUP BY order_sn HAVING count(*) > 1
UNION ALL
SELECT 'shop_ads.data', CAST(data AS VARCHAR), count(*)
FROM {{shop_ads_daily_silver}} AS d WHERE data IS NOT NULL GROUP BY data HAVING count(*) > 1
