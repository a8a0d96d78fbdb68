-- model
SELECT encounter_id, pos, kind, entity_id, name, armor_class, initiative, hitpoints, status FROM board
