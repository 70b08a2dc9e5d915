-- Order lines neither completed nor cancelled, with whole hours since their load as of the newest load.
WITH snap_time AS (SELECT max(loaded_at) AS a FROM order_detail_raw)
SELECT order_sn, item_id, model_id, order_status, create_time, loaded_at,
    CAST(trunc((epoch((SELECT a FROM snap_time)) - epoch(loaded_at)) / 3600) AS BIGINT) AS hours_since_load,
    create_time < (SELECT a FROM snap_time) - INTERVAL 30 DAY AS stuck
FROM {{order_line_facts}} AS l
WHERE order_status IS NULL OR order_status NOT IN ('COMPLETED', 'CANCELLED')
