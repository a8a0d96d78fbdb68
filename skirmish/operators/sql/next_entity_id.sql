-- model
ids AS (SELECT encounter_id FROM pool_rows UNION SELECT encounter_id FROM spawn_requests),
live AS (
  SELECT k.encounter_id, k.entity_id FROM known k
  WHERE NOT (k.kind = 'creature' AND EXISTS (SELECT 1 FROM deleted d
              WHERE d.encounter_id = k.encounter_id AND d.entity_id = k.entity_id))
)
SELECT i.encounter_id, coalesce(max(l.entity_id), 0) + 1 AS next_id
FROM ids i LEFT JOIN live l ON l.encounter_id = i.encounter_id
GROUP BY i.encounter_id
