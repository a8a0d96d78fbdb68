-- model
, arrivals AS (
  SELECT encounter_id, CASE WHEN received_at < TIMESTAMPTZ '2026-05-01 00:00:00+00' THEN 1
                            WHEN received_at < TIMESTAMPTZ '2026-09-01 00:00:00+00' THEN 2 ELSE 3 END AS run
  FROM ingested WHERE request_type IN ('spawn', 'enrol', 'withdraw', 'delete', 'hp')
)
SELECT encounter_id, pos, kind, entity_id, name, armor_class, initiative, hitpoints, status,
       CAST(max(run) AS INTEGER) AS updated_run
FROM board JOIN arrivals USING (encounter_id)
GROUP BY ALL
