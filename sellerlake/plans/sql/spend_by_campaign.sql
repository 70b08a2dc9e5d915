-- Spend and active days per campaign over the whole period, with its latest name and type; positive spend only.
WITH days AS (SELECT * FROM {{campaign_ads_daily_silver}} AS d),
latest AS (
    SELECT campaign_id, nome_anuncio, tipo_anuncio FROM days
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY data DESC) = 1
)
SELECT d.campaign_id, l.nome_anuncio, l.tipo_anuncio, CAST(sum(d.gasto) AS DECIMAL(18, 2)) AS gasto, count(*) AS days
FROM days d JOIN latest l USING (campaign_id)
GROUP BY d.campaign_id, l.nome_anuncio, l.tipo_anuncio
HAVING sum(d.gasto) > 0
