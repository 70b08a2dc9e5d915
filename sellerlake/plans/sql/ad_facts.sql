-- Campaign-days with the campaign's current settings; spend is kept when settings are missing.
SELECT 'shopee' AS canal, d.campaign_id, d.data, d.nome_anuncio, d.tipo_anuncio, d.posicionamento,
    s.item_id, s.qtd_itens, s.status AS status_campanha, s.orcamento AS orcamento_campanha, s.meta_roas,
    d.impressoes, d.cliques, d.ctr, d.gasto, d.custo_por_clique, d.custo_por_conversao_direta,
    d.pedidos_diretos, d.gmv_direto, d.roi_direto, d.cir_direto, d.pedidos_amplos, d.gmv_amplo,
    d.roi_amplo, d.cir_amplo, d.valor_pedidos_diretos, d.valor_pedidos_amplos, d.taxa_conversao, d.loaded_at
FROM {{campaign_ads_daily_silver}} AS d
LEFT JOIN {{campaign_settings_silver}} AS s ON s.campaign_id = d.campaign_id
