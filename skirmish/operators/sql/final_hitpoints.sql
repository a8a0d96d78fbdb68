-- model
SELECT encounter_id, kind, entity_id, hitpoints, changes, status FROM final_hp
