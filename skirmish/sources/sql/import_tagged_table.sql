-- model
SELECT encounter_id, saved_at, row_pos, kind, entity_id FROM snap_ids
