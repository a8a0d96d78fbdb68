-- model
SELECT encounter_id, kind, entity_id, name, armor_class, hitpoints, sheet_row FROM roster
WHERE name = 'Tharvel'
