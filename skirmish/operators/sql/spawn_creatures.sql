-- model
SELECT encounter_id, entity_id, kind, name, armor_class, hitpoints, request_id FROM spawned
