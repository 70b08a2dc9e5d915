-- Keywords present at an item's snapshot and absent from its next one, lost or inconclusive by the 50-term cap.
WITH kw AS (SELECT * FROM {{keywords_silver}} AS k),
snaps AS (
    SELECT item_id, data_snapshot, count(*) AS n,
           lead(data_snapshot) OVER (PARTITION BY item_id ORDER BY data_snapshot) AS next_snapshot
    FROM kw GROUP BY item_id, data_snapshot
),
nexts AS (SELECT s.item_id, s.data_snapshot, s.next_snapshot, t.n AS next_count
          FROM snaps s JOIN snaps t ON t.item_id = s.item_id AND t.data_snapshot = s.next_snapshot)
SELECT k.item_id, k.palavra, k.data_snapshot, x.next_snapshot, x.next_count,
       CASE WHEN x.next_count >= 50 THEN 'inconclusive' ELSE 'lost' END AS verdict
FROM kw k
JOIN nexts x ON x.item_id = k.item_id AND x.data_snapshot = k.data_snapshot
WHERE NOT EXISTS (SELECT 1 FROM kw m WHERE m.item_id = k.item_id AND m.data_snapshot = x.next_snapshot AND m.palavra = k.palavra)
