-- Tables not rewritten for more than 30 whole hours before the newest snapshot time, and empty tables.
WITH snap_time AS (SELECT max(aferido_em) AS a FROM structure_history),
newest AS (
    SELECT tabela, linhas,
        CASE WHEN ultima_escrita IS NOT NULL THEN
            CAST(floor(epoch((SELECT a FROM snap_time)) - epoch(ultima_escrita)) AS BIGINT) // 3600
        END AS hours
    FROM structure_history
    QUALIFY aferido_em = max(aferido_em) OVER (PARTITION BY tabela)
)
SELECT tabela, 'empty' AS problem, max(hours) AS hours FROM newest WHERE linhas = 0 GROUP BY tabela
UNION ALL
SELECT tabela, 'stale' AS problem, max(hours) AS hours FROM newest WHERE hours > 30 GROUP BY tabela
