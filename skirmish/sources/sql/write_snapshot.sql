SELECT encounter_id, saved_at, row_pos, id, name, armor_class, hitpoints, initiative, indicator
FROM snapshot_rows
QUALIFY saved_at = max(saved_at) OVER (PARTITION BY encounter_id)
