-- model
SELECT encounter_id, kind, name FROM roster
