-- model
all_encounters AS (
  SELECT encounter_id FROM pool_rows UNION SELECT encounter_id FROM snapshot_rows
  UNION SELECT encounter_id FROM enrol_requests UNION SELECT encounter_id FROM withdraw_requests
  UNION SELECT encounter_id FROM spawn_requests UNION SELECT encounter_id FROM delete_requests
  UNION SELECT encounter_id FROM hp_changes UNION SELECT encounter_id FROM turn_advances
  UNION SELECT encounter_id FROM control_requests
)
SELECT a.encounter_id, count(p.entity_id) AS participants, count(p.entity_id) = 0 AS is_empty
FROM all_encounters a LEFT JOIN participants p ON p.encounter_id = a.encounter_id
GROUP BY a.encounter_id
