-- Snapshots whose signature differs from the table's previous snapshot, with the business-zone day.
WITH d AS (SELECT DISTINCT aferido_em, tabela, colunas, assinatura, linhas, ultima_escrita FROM structure_history),
p AS (
    SELECT *, lag(assinatura) OVER (PARTITION BY tabela ORDER BY aferido_em ASC, assinatura DESC, linhas ASC NULLS FIRST)
        AS previous_signature
    FROM d
)
SELECT tabela, aferido_em,
    CAST((aferido_em AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS day,
    previous_signature, assinatura
FROM p
WHERE previous_signature IS NOT NULL AND assinatura <> previous_signature
