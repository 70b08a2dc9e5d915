-- Campaigns whose current settings advertise more than one item.
SELECT campaign_id, nome_anuncio, qtd_itens FROM {{campaign_settings_silver}} AS s WHERE qtd_itens > 1
