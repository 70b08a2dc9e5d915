-- Monthly operating expenses with month and amount present; blank notes become NULL.
SELECT CAST(competencia AS DATE) AS competencia, CAST(valor AS DECIMAL(18, 2)) AS valor, canal, categoria, descricao,
    CASE WHEN trim(observacao, ' ') <> '' THEN observacao END AS observacao
FROM expense_sheet
WHERE competencia IS NOT NULL AND valor IS NOT NULL
