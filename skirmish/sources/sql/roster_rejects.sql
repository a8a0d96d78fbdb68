-- model
SELECT encounter_id, kind, sheet_row, reason FROM pool_class WHERE reason IS NOT NULL
