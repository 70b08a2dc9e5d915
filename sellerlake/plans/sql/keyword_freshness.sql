-- One row when the newest keyword snapshot is more than ten business days old at the newest keyword load.
WITH n AS (SELECT max(data_snapshot) AS newest FROM {{keywords_silver}} AS k),
a AS (SELECT CAST((max(loaded_at) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS today FROM keyword_raw)
SELECT newest, CAST(date_diff('day', newest, today) AS INTEGER) AS days_old
FROM n, a
WHERE newest IS NOT NULL AND date_diff('day', newest, today) > 10
