-- model
SELECT encounter_id, pos, kind, entity_id FROM turn_order WHERE pos = least(3, n)
