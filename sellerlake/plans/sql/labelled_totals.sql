-- Manual media expense beside shop-level ad spend, one labelled rounded total each.
SELECT 'expenses_media' AS source, CAST(round(coalesce(sum(valor), 0), 2) AS DECIMAL(18, 2)) AS total
FROM expense_sheet WHERE categoria = 'midia_manual' AND canal = 'shopee'
UNION ALL
SELECT 'shop_ads', CAST(round(coalesce(sum(gasto), 0), 2) AS DECIMAL(18, 2)) FROM {{shop_ads_daily_silver}} AS s
