-- Repeated grain keys of the four report tables, NULL key parts grouping together.
SELECT 'order_line_facts' AS table_name,
    concat_ws('|', coalesce(order_sn, 'null'), coalesce(CAST(item_id AS VARCHAR), 'null'), coalesce(CAST(model_id AS VARCHAR), 'null')) AS key_text,
    count(*) AS rows
FROM {{order_line_facts}} AS t GROUP BY order_sn, item_id, model_id HAVING count(*) > 1
UNION ALL
SELECT 'ad_facts', concat_ws('|', coalesce(CAST(campaign_id AS VARCHAR), 'null'), coalesce(CAST(data AS VARCHAR), 'null')), count(*)
FROM {{ad_facts}} AS t GROUP BY campaign_id, data HAVING count(*) > 1
UNION ALL
SELECT 'keyword_trends', concat_ws('|', coalesce(CAST(item_id AS VARCHAR), 'null'), coalesce(palavra, 'null'), coalesce(CAST(data_snapshot AS VARCHAR), 'null')), count(*)
FROM {{keyword_trends}} AS t GROUP BY item_id, palavra, data_snapshot HAVING count(*) > 1
UNION ALL
SELECT 'operating_expenses', concat_ws('|', coalesce(CAST(competencia AS VARCHAR), 'null'), coalesce(canal, 'null'), coalesce(categoria, 'null'), coalesce(descricao, 'null')), count(*)
FROM {{operating_expenses}} AS t GROUP BY competencia, canal, categoria, descricao HAVING count(*) > 1
