-- Loads of the order log: rows, rows without load time, distinct loads, oldest and newest load.
SELECT count(*) AS rows, count(*) FILTER (WHERE loaded_at IS NULL) AS null_loaded_at,
    count(DISTINCT loaded_at) AS loads, min(loaded_at) AS first_load, max(loaded_at) AS last_load,
    count(*) FILTER (WHERE extraction_date IS NULL) AS null_extraction_date
FROM order_detail_raw
