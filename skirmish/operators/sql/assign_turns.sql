-- model
adv AS (
  SELECT encounter_id, request_id,
         row_number() OVER (PARTITION BY encounter_id ORDER BY request_id) AS k
  FROM (SELECT DISTINCT ON (request_id) * FROM turn_advances)
)
SELECT a.request_id, a.encounter_id, a.k AS turn_no, CAST((a.k - 1) // t.n + 1 AS BIGINT) AS round_no,
       t.kind, t.entity_id
FROM adv a JOIN turn_order t
  ON t.encounter_id = a.encounter_id AND t.pos = ((a.k - 1) % t.n) + 1
