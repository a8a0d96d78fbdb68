-- model
, moments AS (
  SELECT op, request_id, encounter_id FROM control_requests
  UNION SELECT 'restart', request_id, encounter_id FROM restarts
), present AS (
  SELECT m.op, m.request_id, s.encounter_id, s.kind, s.entity_id, s.initiative, s.enrol_request_id
  FROM moments m JOIN stays s USING (encounter_id)
  WHERE s.enrol_request_id < m.request_id
    AND (s.withdraw_request_id IS NULL OR s.withdraw_request_id > m.request_id)
), latest AS (
  SELECT p.op, p.request_id, p.kind, p.entity_id, max_by(h.hitpoints, h.request_id) AS hitpoints
  FROM present p JOIN history h USING (encounter_id, kind, entity_id, enrol_request_id)
  WHERE h.request_id < p.request_id GROUP BY ALL
), valued AS (
  SELECT p.*, k.name, k.armor_class, coalesce(l.hitpoints, k.hitpoints) AS hitpoints
  FROM present p JOIN known k USING (encounter_id, kind, entity_id)
  LEFT JOIN latest l USING (op, request_id, kind, entity_id)
)
SELECT op, request_id, encounter_id,
       row_number() OVER (PARTITION BY op, request_id ORDER BY initiative DESC, enrol_request_id) AS pos,
       kind, entity_id, name, armor_class, initiative, hitpoints,
       CASE WHEN hitpoints > 0 THEN 'alive' ELSE 'down' END AS status
FROM valued
