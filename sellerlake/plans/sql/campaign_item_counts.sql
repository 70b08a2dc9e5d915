-- Items per campaign from current settings, and how many campaigns advertise several.
WITH s AS (SELECT campaign_id, qtd_itens, coalesce(qtd_itens > 1, false) AS multi_item FROM {{campaign_settings_silver}} AS c)
SELECT campaign_id, qtd_itens, multi_item, count(*) FILTER (WHERE multi_item) OVER () AS campaigns_with_several FROM s
