-- Keyword snapshots with the previous volume of the same item and term, its change, and rank in the item.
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
),
kw AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY item_id, palavra, data_snapshot
        ORDER BY loaded_at DESC NULLS LAST, extraction_date DESC NULLS LAST, raw_data DESC) = 1
),
prev AS (
    SELECT *, lag(volume_busca) OVER (PARTITION BY item_id, palavra ORDER BY data_snapshot) AS volume_anterior
    FROM kw
)
SELECT 'shopee' AS canal, item_id, palavra, data_snapshot, volume_busca, qualidade, lance_sugerido, no_catalogo,
    volume_anterior,
    volume_busca - volume_anterior AS variacao_absoluta,
    CASE WHEN volume_anterior <> 0 THEN
        CAST(round(CAST(volume_busca - volume_anterior AS DECIMAL(38, 10)) * 100 / volume_anterior, 1) AS DECIMAL(20, 1))
    END AS variacao_pct,
    CAST(row_number() OVER (PARTITION BY item_id, data_snapshot ORDER BY volume_busca DESC NULLS LAST, palavra ASC) AS INTEGER)
        AS posicao_no_item,
    loaded_at
FROM prev
