-- Item-term pairs common to the two newest keyword snapshots, and whether their volume changed.
WITH kw AS (SELECT * FROM {{keywords_silver}} AS k),
snaps AS (SELECT DISTINCT data_snapshot FROM kw ORDER BY data_snapshot DESC LIMIT 2),
d AS (SELECT min(data_snapshot) AS d1, max(data_snapshot) AS d2 FROM snaps),
a AS (SELECT item_id, palavra, volume_busca AS volume_1 FROM kw WHERE data_snapshot = (SELECT d1 FROM d)),
b AS (SELECT item_id, palavra, volume_busca AS volume_2 FROM kw WHERE data_snapshot = (SELECT d2 FROM d))
SELECT a.item_id, a.palavra, volume_1, volume_2, volume_1 IS DISTINCT FROM volume_2 AS changed
FROM a JOIN b ON a.item_id = b.item_id AND a.palavra = b.palavra
WHERE (SELECT d1 FROM d) < (SELECT d2 FROM d)
