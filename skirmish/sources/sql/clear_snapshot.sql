SELECT s.encounter_id, s.saved_at, s.row_pos, s.id, s.name, s.armor_class, s.hitpoints,
       s.initiative, s.indicator
FROM (SELECT * FROM snapshot_rows
      QUALIFY saved_at = max(saved_at) OVER (PARTITION BY encounter_id)) s
LEFT JOIN (SELECT encounter_id, max(ts) AS reset_ts FROM control_requests WHERE op = 'reset'
           GROUP BY encounter_id) r ON r.encounter_id = s.encounter_id
WHERE r.reset_ts IS NULL OR s.saved_at > r.reset_ts
