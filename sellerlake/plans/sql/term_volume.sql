-- Search volume per term and snapshot, counted once per term rather than once per item.
WITH typed AS (
    SELECT
        CAST(json_extract_string(raw_data, '$.item_id') AS BIGINT) AS item_id,
        json_extract_string(raw_data, '$.keyword') AS palavra,
        CAST(json_extract_string(raw_data, '$.data_snapshot') AS DATE) AS data_snapshot,
        CAST(json_extract_string(raw_data, '$.search_volume') AS BIGINT) AS volume_busca,
        raw_data, extraction_date, loaded_at
    FROM keyword_raw
),
kw AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY item_id, palavra, data_snapshot
        ORDER BY loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC) = 1
)
SELECT palavra, data_snapshot, max(volume_busca) AS volume_busca, count(DISTINCT item_id) AS items
FROM kw
GROUP BY palavra, data_snapshot
