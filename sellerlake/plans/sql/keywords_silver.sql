-- Typed keyword suggestions, one row per item, exact keyword text and snapshot.
WITH typed AS (
    SELECT
        CAST(json_extract_string(raw_data, '$.item_id') AS BIGINT) AS item_id,
        json_extract_string(raw_data, '$.keyword') AS palavra,
        CAST(json_extract_string(raw_data, '$.data_snapshot') AS DATE) AS data_snapshot,
        CAST(json_extract_string(raw_data, '$.search_volume') AS BIGINT) AS volume_busca,
        CAST(json_extract_string(raw_data, '$.quality_score') AS BIGINT) AS qualidade,
        CAST(json_extract_string(raw_data, '$.suggested_bid') AS DECIMAL(20, 9)) AS lance_sugerido,
        CAST(json_extract_string(raw_data, '$.no_catalogo') AS BOOLEAN) AS no_catalogo,
        raw_data, extraction_date, loaded_at
    FROM keyword_raw
)
SELECT item_id, palavra, data_snapshot, volume_busca, qualidade, lance_sugerido, no_catalogo, extraction_date, loaded_at
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY item_id, palavra, data_snapshot
    ORDER BY loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC) = 1
