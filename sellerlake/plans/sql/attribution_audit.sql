-- Among campaign-days with positive direct GMV, those whose broad attribution equals the direct one.
SELECT count(*) AS rows_positive,
    count(*) FILTER (WHERE gmv_amplo = gmv_direto AND pedidos_amplos = pedidos_diretos) AS equal_rows,
    CAST(sum(gmv_direto) FILTER (WHERE gmv_amplo = gmv_direto AND pedidos_amplos = pedidos_diretos) AS DECIMAL(18, 2)) AS equal_gmv,
    CAST(coalesce(sum(pedidos_diretos) FILTER (WHERE gmv_amplo = gmv_direto AND pedidos_amplos = pedidos_diretos), 0) AS BIGINT) AS equal_orders
FROM {{ad_facts}} AS a
WHERE gmv_direto > 0
