-- Tables whose newest signature changed from the previous snapshot and has fewer columns.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tabela ORDER BY aferido_em DESC, assinatura ASC, linhas DESC NULLS LAST) AS n
    FROM (SELECT DISTINCT aferido_em, tabela, colunas, assinatura, linhas, ultima_escrita FROM structure_history)
)
SELECT a.tabela, b.colunas AS previous_columns, a.colunas AS current_columns
FROM ranked a JOIN ranked b ON a.tabela = b.tabela AND a.n = 1 AND b.n = 2
WHERE a.assinatura <> b.assinatura AND a.colunas < b.colunas
