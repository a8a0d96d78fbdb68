-- model
SELECT request_id, encounter_id, kind, entity_id, ts, delta, previous, hitpoints FROM history
