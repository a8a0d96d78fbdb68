-- model
SELECT encounter_id, row_pos, reason FROM snap_class WHERE reason IS NOT NULL
