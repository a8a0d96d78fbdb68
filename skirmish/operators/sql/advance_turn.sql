-- model
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY initiative DESC, row_pos) AS q,
         count(*) OVER (PARTITION BY encounter_id) AS n
  FROM restored
),
cur AS (
  SELECT encounter_id, max(CASE WHEN is_current THEN q END) AS c, any_value(n) AS n
  FROM ranked GROUP BY encounter_id
)
SELECT r.encounter_id, r.kind, r.entity_id,
       CAST(CASE WHEN c.c IS NOT NULL AND c.c = c.n THEN 2 ELSE 1 END AS BIGINT) AS round_no
FROM ranked r JOIN cur c ON c.encounter_id = r.encounter_id
WHERE r.q = CASE WHEN c.c IS NULL OR c.c = c.n THEN 1 ELSE c.c + 1 END
