-- Items ever sold or advertised, plus the catalogue items of the newest keyword snapshot.
WITH sold AS (SELECT DISTINCT item_id FROM {{order_items_silver}} AS i WHERE item_id IS NOT NULL),
adv AS (SELECT DISTINCT item_id FROM {{campaign_settings_silver}} AS s WHERE item_id IS NOT NULL),
kw AS (SELECT * FROM {{keywords_silver}} AS k),
cat AS (SELECT DISTINCT item_id FROM kw WHERE no_catalogo AND data_snapshot = (SELECT max(data_snapshot) FROM kw) AND item_id IS NOT NULL),
ids AS (SELECT item_id FROM sold UNION SELECT item_id FROM adv UNION SELECT item_id FROM cat)
SELECT item_id,
    item_id IN (SELECT item_id FROM sold) AS sold,
    item_id IN (SELECT item_id FROM adv) AS advertised,
    item_id IN (SELECT item_id FROM cat) AS in_catalog
FROM ids
