-- The trailing bracketed label of each ad name, and whether the campaign is a group campaign.
SELECT campaign_id, nome_anuncio,
    nullif(regexp_extract(nome_anuncio, '\[([^\[\]]*)\]$', 1), '') AS label,
    bool_or(qtd_itens IS NULL) AS is_group
FROM {{ad_facts}} AS a
GROUP BY campaign_id, nome_anuncio
