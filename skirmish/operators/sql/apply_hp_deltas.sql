-- model
pending AS (
  SELECT r.encounter_id, r.kind, r.entity_id, arg_max(c.delta, c.request_id) AS delta
  FROM restored r JOIN hp_changes c
    ON c.encounter_id = r.encounter_id AND c.kind = r.kind AND c.entity_id = r.entity_id
   AND c.delta IS NOT NULL AND c.ts > r.saved_at
  GROUP BY ALL
)
SELECT r.encounter_id, r.kind, r.entity_id, r.hitpoints AS hitpoints_saved, p.delta,
       CASE WHEN p.delta IS NULL THEN r.hitpoints
            WHEN p.delta < 0 THEN greatest(0, r.hitpoints + p.delta)
            ELSE r.hitpoints + p.delta END AS hitpoints
FROM restored r LEFT JOIN pending p
  ON p.encounter_id = r.encounter_id AND p.kind = r.kind AND p.entity_id = r.entity_id
