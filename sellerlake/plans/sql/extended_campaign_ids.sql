-- Listed campaign ids plus the hand-registered ones, marking ids registered both ways.
WITH listed AS (SELECT DISTINCT campaign_id FROM {{campaign_settings_silver}} AS s WHERE campaign_id IS NOT NULL),
extras AS (SELECT DISTINCT campaign_id FROM extra_campaigns WHERE campaign_id IS NOT NULL)
SELECT coalesce(l.campaign_id, e.campaign_id) AS campaign_id,
    CASE WHEN l.campaign_id IS NOT NULL THEN 'listed' ELSE 'extra' END AS origin,
    e.campaign_id IS NOT NULL AS also_extra
FROM listed l FULL OUTER JOIN extras e ON l.campaign_id = e.campaign_id
