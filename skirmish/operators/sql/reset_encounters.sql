-- model
chosen AS (
  SELECT encounter_id FROM (SELECT DISTINCT ON (request_id) * FROM control_requests)
  GROUP BY encounter_id HAVING arg_max(op, request_id) = 'reset'
)
SELECT encounter_id, kind, entity_id, name, armor_class, hitpoints FROM roster
WHERE encounter_id IN (SELECT encounter_id FROM chosen)
