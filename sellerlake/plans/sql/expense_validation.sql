-- Expense sheet rows dated off the first of the month or with a channel outside the allowed three.
WITH rows AS (
    SELECT competencia, canal, categoria, descricao, valor FROM expense_sheet
    WHERE NOT (competencia IS NULL AND canal IS NULL AND categoria IS NULL AND descricao IS NULL AND valor IS NULL AND observacao IS NULL)
)
SELECT *, 'month_not_first_day' AS reason FROM rows WHERE competencia IS NOT NULL AND day(competencia) <> 1
UNION ALL
SELECT *, 'bad_channel' AS reason FROM rows WHERE canal IS NOT NULL AND canal NOT IN ('shopee', 'mercado_livre', 'comum')
