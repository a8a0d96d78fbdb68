-- model
SELECT encounter_id, entity_id, request_id FROM deleted
