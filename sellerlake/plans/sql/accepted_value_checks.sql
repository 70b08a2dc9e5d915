-- Coded values of the report tables outside their accepted domains (NULL passes, exact text).
SELECT 'order_line_facts.order_status' AS "check", order_status AS value, count(*) AS rows
FROM {{order_line_facts}} AS l
WHERE order_status NOT IN ('UNPAID', 'READY_TO_SHIP', 'PROCESSED', 'SHIPPED', 'TO_CONFIRM_RECEIVE', 'TO_RETURN', 'CANCELLED', 'COMPLETED')
GROUP BY order_status
UNION ALL
SELECT 'operating_expenses.canal', canal, count(*) FROM {{operating_expenses}} AS e
WHERE canal NOT IN ('shopee', 'mercado_livre', 'comum') GROUP BY canal
UNION ALL
SELECT 'operating_expenses.categoria', categoria, count(*) FROM {{operating_expenses}} AS e
WHERE categoria NOT IN ('assinaturas', 'agencia_marketing', 'consultoria', 'pro_labore') GROUP BY categoria
UNION ALL
SELECT 'ad_facts.tipo_anuncio', tipo_anuncio, count(*) FROM {{ad_facts}} AS a
WHERE tipo_anuncio NOT IN ('manual', 'auto', 'gms') GROUP BY tipo_anuncio
UNION ALL
SELECT 'ad_facts.status_campanha', status_campanha, count(*) FROM {{ad_facts}} AS a
WHERE status_campanha NOT IN ('ongoing', 'closed', 'paused') GROUP BY status_campanha
