-- Report-table columns at the newest signature with no dictionary entry for that same table and field.
WITH newest AS (
    SELECT tabela, assinatura FROM structure_history
    QUALIFY aferido_em = max(aferido_em) OVER (PARTITION BY tabela)
),
cols AS (SELECT DISTINCT tabela AS table_name, unnest(string_split(assinatura, ',')) AS column_name FROM newest)
SELECT table_name, column_name FROM cols
WHERE column_name <> ''
  AND NOT EXISTS (SELECT 1 FROM field_dictionary d WHERE d.tabela = cols.table_name AND d.campo = cols.column_name)
