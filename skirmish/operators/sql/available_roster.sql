-- model
available AS (
  SELECT k.* FROM known k
  WHERE NOT EXISTS (SELECT 1 FROM participants p WHERE p.encounter_id = k.encounter_id
                      AND p.kind = k.kind AND p.entity_id = k.entity_id)
    AND NOT (k.kind = 'creature' AND EXISTS (SELECT 1 FROM deleted d
              WHERE d.encounter_id = k.encounter_id AND d.entity_id = k.entity_id))
)
SELECT encounter_id, kind, entity_id, name, armor_class, hitpoints FROM available
