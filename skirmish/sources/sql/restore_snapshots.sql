-- model
SELECT encounter_id, saved_at, kind, entity_id, name, armor_class, hitpoints, initiative, row_pos,
       pos, is_current
FROM restored
