-- The five most searched terms per item and snapshot.
SELECT item_id, data_snapshot, posicao_no_item, palavra, volume_busca
FROM {{keyword_trends}} AS t
WHERE posicao_no_item <= 5
