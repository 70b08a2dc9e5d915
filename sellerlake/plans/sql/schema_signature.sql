-- Column count and sorted column names of each report table at its newest snapshot.
WITH newest AS (
    SELECT tabela, assinatura FROM structure_history
    QUALIFY aferido_em = max(aferido_em) OVER (PARTITION BY tabela)
),
cols AS (SELECT DISTINCT tabela, unnest(string_split(assinatura, ',')) AS c FROM newest)
SELECT tabela, count(*) AS colunas, string_agg(c, ',' ORDER BY c) AS assinatura
FROM cols WHERE c <> ''
GROUP BY tabela
