SELECT 'enrol' AS request_type, request_id, encounter_id,
       CASE WHEN entity_id IS NULL THEN 'missing_entity'
            WHEN initiative IS NULL OR initiative NOT BETWEEN 1 AND 30 THEN 'bad_initiative' END AS reason
FROM (SELECT DISTINCT ON (request_id) * FROM enrol_requests)
UNION ALL
SELECT 'spawn', request_id, encounter_id,
       CASE WHEN coalesce(armor_class, 10) NOT BETWEEN 1 AND 30 THEN 'bad_armor'
            WHEN coalesce(hitpoints, 10) < 0 THEN 'bad_hitpoints'
            WHEN coalesce(amount, 1) < 1 THEN 'bad_amount' END
FROM (SELECT DISTINCT ON (request_id) * FROM spawn_requests)
