-- The ten highest-volume terms of the newest snapshot.
WITH terms AS (SELECT * FROM {{term_volume}} AS t),
newest AS (SELECT * FROM terms WHERE data_snapshot = (SELECT max(data_snapshot) FROM terms))
SELECT CAST(row_number() OVER (ORDER BY volume_busca DESC NULLS LAST, palavra) AS INTEGER) AS rank, palavra, volume_busca
FROM newest
QUALIFY rank <= 10
