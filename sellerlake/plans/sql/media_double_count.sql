-- Manual media expense on the marketplace channel, reported only when it sums above zero.
SELECT 'expenses_media' AS source, CAST(sum(valor) AS DECIMAL(18, 2)) AS total
FROM expense_sheet WHERE categoria = 'midia_manual' AND canal = 'shopee'
HAVING sum(valor) > 0
