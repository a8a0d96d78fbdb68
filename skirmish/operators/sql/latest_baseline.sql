-- model
SELECT encounter_id, kind, entity_id, hitpoints, source, request_id FROM baseline
