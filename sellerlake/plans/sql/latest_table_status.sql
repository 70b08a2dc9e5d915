-- Rows at each table's newest snapshot, with business days from the last write to the newest snapshot time.
WITH snap_time AS (SELECT max(aferido_em) AS a FROM structure_history)
SELECT tabela, aferido_em, linhas,
    CAST(date_diff('day',
        CAST((ultima_escrita AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE),
        CAST(((SELECT a FROM snap_time) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE)) AS INTEGER) AS days_since_write
FROM structure_history
QUALIFY aferido_em = max(aferido_em) OVER (PARTITION BY tabela)
