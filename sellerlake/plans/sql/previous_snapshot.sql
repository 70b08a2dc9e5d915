-- The second newest distinct structure snapshot of each table.
SELECT aferido_em, tabela, colunas, assinatura, linhas, ultima_escrita
FROM (SELECT DISTINCT aferido_em, tabela, colunas, assinatura, linhas, ultima_escrita FROM structure_history)
QUALIFY row_number() OVER (PARTITION BY tabela ORDER BY aferido_em DESC, assinatura ASC, linhas DESC NULLS LAST) = 2
