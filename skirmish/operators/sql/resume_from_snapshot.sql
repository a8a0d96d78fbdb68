-- model
later AS (
  SELECT r.encounter_id, r.kind, r.entity_id, r.hitpoints AS start_hp, c.request_id, c.delta,
         row_number() OVER (PARTITION BY r.encounter_id, r.kind, r.entity_id ORDER BY c.request_id) AS i
  FROM restored r JOIN (SELECT DISTINCT ON (request_id) * FROM hp_changes WHERE delta IS NOT NULL) c
    ON c.encounter_id = r.encounter_id AND c.kind = r.kind AND c.entity_id = r.entity_id
   AND c.ts > r.saved_at
),
folded AS (
  WITH RECURSIVE f(encounter_id, kind, entity_id, i, hp) AS (
    SELECT encounter_id, kind, entity_id, i,
           CASE WHEN delta < 0 THEN greatest(0, start_hp + delta) ELSE start_hp + delta END
    FROM later WHERE i = 1
    UNION ALL
    SELECT f.encounter_id, f.kind, f.entity_id, l.i,
           CASE WHEN l.delta < 0 THEN greatest(0, f.hp + l.delta) ELSE f.hp + l.delta END
    FROM f JOIN later l ON l.encounter_id = f.encounter_id AND l.kind = f.kind
     AND l.entity_id = f.entity_id AND l.i = f.i + 1
  )
  SELECT encounter_id, kind, entity_id, arg_max(hp, i) AS hp, max(i) AS changes FROM f GROUP BY ALL
)
SELECT r.encounter_id, r.kind, r.entity_id, coalesce(f.changes, 0) AS changes,
       coalesce(f.hp, r.hitpoints) AS hitpoints,
       CASE WHEN coalesce(f.hp, r.hitpoints) > 0 THEN 'alive' ELSE 'down' END AS status
FROM restored r LEFT JOIN folded f
  ON f.encounter_id = r.encounter_id AND f.kind = r.kind AND f.entity_id = r.entity_id
