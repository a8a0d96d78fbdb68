WITH
sheet_trim AS (
  SELECT encounter_id, kind, saved_at, sheet_row, name,
         regexp_replace(id, '^\s+|\s+$', '', 'g') AS t_id,
         regexp_replace(armor_class, '^\s+|\s+$', '', 'g') AS t_ac,
         regexp_replace(hitpoints, '^\s+|\s+$', '', 'g') AS t_hp
  FROM pool_rows
),
sheet_typed AS (
  SELECT encounter_id, kind, saved_at, sheet_row, name,
         CASE WHEN regexp_full_match(t_id, '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(t_id, '^(-?[0-9]+)', 1) AS BIGINT) END AS entity_id,
         CASE WHEN regexp_full_match(t_ac, '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(t_ac, '^(-?[0-9]+)', 1) AS INTEGER) END AS armor_class,
         CASE WHEN regexp_full_match(t_hp, '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(t_hp, '^(-?[0-9]+)', 1) AS BIGINT) END AS hitpoints
  FROM sheet_trim
),
sheet_ok AS (
  SELECT * FROM sheet_typed
  WHERE entity_id >= 1 AND armor_class IS NOT NULL AND hitpoints IS NOT NULL
),
sheet_clean AS (
  SELECT encounter_id, kind, saved_at, entity_id, any_value(name) AS name,
         any_value(armor_class) AS armor_class, any_value(hitpoints) AS hitpoints
  FROM sheet_ok
  GROUP BY encounter_id, kind, saved_at, entity_id
  HAVING count(DISTINCT (coalesce(name, chr(0) || 'null'), armor_class, hitpoints)) = 1
),
listing AS (
  SELECT encounter_id, kind, saved_at,
         lag(saved_at) OVER (PARTITION BY encounter_id, kind ORDER BY saved_at) AS prev_at
  FROM (SELECT DISTINCT encounter_id, kind, saved_at FROM pool_rows)
),
pairs AS (SELECT * FROM listing WHERE prev_at IS NOT NULL),
later AS (
  SELECT c.* FROM sheet_clean c JOIN pairs p
    ON p.encounter_id = c.encounter_id AND p.kind = c.kind AND p.saved_at = c.saved_at
),
earlier AS (
  SELECT p.saved_at AS at_, c.* FROM sheet_clean c JOIN pairs p
    ON p.encounter_id = c.encounter_id AND p.kind = c.kind AND p.prev_at = c.saved_at
)
SELECT coalesce(l.encounter_id, e.encounter_id) AS encounter_id, coalesce(l.kind, e.kind) AS kind,
       coalesce(l.saved_at, e.at_) AS saved_at, coalesce(l.entity_id, e.entity_id) AS entity_id,
       CASE WHEN e.entity_id IS NULL THEN 'added'
            WHEN l.entity_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM later l FULL JOIN earlier e
  ON e.encounter_id = l.encounter_id AND e.kind = l.kind AND e.at_ = l.saved_at
 AND e.entity_id = l.entity_id
WHERE e.entity_id IS NULL OR l.entity_id IS NULL
   OR l.name IS DISTINCT FROM e.name OR l.armor_class <> e.armor_class
   OR l.hitpoints <> e.hitpoints
