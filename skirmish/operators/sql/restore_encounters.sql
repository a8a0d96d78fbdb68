-- model
chosen AS (
  SELECT encounter_id FROM (SELECT DISTINCT ON (request_id) * FROM control_requests)
  GROUP BY encounter_id HAVING arg_max(op, request_id) = 'load'
)
SELECT encounter_id, kind, entity_id, 'active' AS state, name, armor_class, hitpoints, initiative,
       is_current
FROM restored WHERE encounter_id IN (SELECT encounter_id FROM chosen)
UNION ALL
SELECT r.encounter_id, r.kind, r.entity_id, 'available', r.name, r.armor_class, r.hitpoints,
       CAST(NULL AS INTEGER), false
FROM roster r
WHERE r.encounter_id IN (SELECT encounter_id FROM chosen)
  AND NOT EXISTS (SELECT 1 FROM restored s WHERE s.encounter_id = r.encounter_id
                    AND s.kind = r.kind AND s.entity_id = r.entity_id)
