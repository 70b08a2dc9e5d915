-- Ad ratios recomputed from whole-period totals per campaign, never averaged from daily ratios.
WITH t AS (
    SELECT campaign_id,
        sum(gasto) AS gasto, sum(gmv_direto) AS gmv_direto, sum(impressoes) AS impressoes,
        sum(cliques) AS cliques, sum(pedidos_diretos) AS pedidos_diretos
    FROM {{campaign_ads_daily_silver}} AS d
    GROUP BY campaign_id
)
SELECT campaign_id,
    CAST(gasto AS DECIMAL(18, 2)) AS gasto,
    CAST(gmv_direto AS DECIMAL(18, 2)) AS gmv_direto,
    CAST(impressoes AS BIGINT) AS impressoes,
    CAST(cliques AS BIGINT) AS cliques,
    CAST(pedidos_diretos AS BIGINT) AS pedidos_diretos,
    CAST(CASE WHEN gasto <> 0 THEN round(CAST(gmv_direto AS DECIMAL(38, 12)) / gasto, 4) END AS DECIMAL(20, 9)) AS roi,
    CAST(CASE WHEN gmv_direto <> 0 THEN round(CAST(gasto AS DECIMAL(38, 12)) / gmv_direto, 4) END AS DECIMAL(20, 9)) AS cir,
    CAST(CASE WHEN impressoes <> 0 THEN round(CAST(cliques AS DECIMAL(38, 12)) / impressoes, 4) END AS DECIMAL(20, 9)) AS ctr,
    CAST(CASE WHEN cliques <> 0 THEN round(CAST(gasto AS DECIMAL(38, 12)) / cliques, 4) END AS DECIMAL(20, 9)) AS cpc,
    CAST(CASE WHEN pedidos_diretos <> 0 THEN round(CAST(gasto AS DECIMAL(38, 12)) / pedidos_diretos, 4) END AS DECIMAL(20, 9))
        AS cost_per_direct_order
FROM t
