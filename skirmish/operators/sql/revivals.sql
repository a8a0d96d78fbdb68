-- model
SELECT request_id, encounter_id, kind, entity_id, ts, hitpoints FROM history
WHERE previous <= 0 AND hitpoints > 0
