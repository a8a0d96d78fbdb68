-- The encounter model in DuckDB SQL: typed rosters, spawned creatures, known
-- entities, the membership replay as a step-by-step fold, stays, and the
-- hit-point history as a step-by-step fold. Query files append to this WITH.
WITH
pool_cur AS (
  SELECT * FROM pool_rows
  QUALIFY saved_at = max(saved_at) OVER (PARTITION BY encounter_id, kind)
),
pool_trim AS (
  SELECT encounter_id, kind, saved_at, sheet_row, name,
         regexp_replace(id, '^\s+|\s+$', '', 'g') AS t_id,
         regexp_replace(armor_class, '^\s+|\s+$', '', 'g') AS t_ac,
         regexp_replace(hitpoints, '^\s+|\s+$', '', 'g') AS t_hp
  FROM pool_cur
),
pool_typed AS (
  SELECT encounter_id, kind, saved_at, sheet_row, name,
         CASE WHEN regexp_full_match(t_id, '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(t_id, '^(-?[0-9]+)', 1) AS BIGINT) END AS entity_id,
         CASE WHEN regexp_full_match(t_ac, '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(t_ac, '^(-?[0-9]+)', 1) AS INTEGER) END AS armor_class,
         CASE WHEN regexp_full_match(t_hp, '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(t_hp, '^(-?[0-9]+)', 1) AS BIGINT) END AS hitpoints
  FROM pool_trim
),
pool_reason AS (
  SELECT *, CASE WHEN entity_id IS NULL OR entity_id < 1 THEN 'bad_id'
                 WHEN armor_class IS NULL THEN 'bad_armor'
                 WHEN hitpoints IS NULL THEN 'bad_hitpoints' END AS r0
  FROM pool_typed
),
key_variants AS (
  SELECT encounter_id, kind, entity_id, count(*) AS variants
  FROM (SELECT DISTINCT encounter_id, kind, entity_id, name, armor_class, hitpoints
        FROM pool_reason WHERE r0 IS NULL)
  GROUP BY encounter_id, kind, entity_id
),
pool_class AS (
  SELECT p.*, CASE WHEN p.r0 IS NOT NULL THEN p.r0
                   WHEN v.variants > 1 THEN 'duplicate_key' END AS reason
  FROM pool_reason p LEFT JOIN key_variants v
    ON v.encounter_id = p.encounter_id AND v.kind = p.kind AND v.entity_id = p.entity_id
),
roster AS (
  SELECT encounter_id, kind, entity_id, any_value(name) AS name,
         any_value(armor_class) AS armor_class, any_value(hitpoints) AS hitpoints,
         min(sheet_row) AS sheet_row
  FROM pool_class WHERE reason IS NULL
  GROUP BY encounter_id, kind, entity_id
),
spawn_ok AS (
  SELECT request_id, encounter_id, coalesce(name, '') AS name,
         coalesce(armor_class, 10) AS armor_class, coalesce(hitpoints, 10) AS hitpoints,
         coalesce(amount, 1) AS amount
  FROM (SELECT DISTINCT ON (request_id) * FROM spawn_requests)
  WHERE coalesce(armor_class, 10) BETWEEN 1 AND 30
    AND coalesce(hitpoints, 10) >= 0 AND coalesce(amount, 1) >= 1
),
spawn_base AS (
  SELECT s.*, CAST(coalesce(t.top, 0)
           + coalesce(sum(s.amount) OVER (PARTITION BY s.encounter_id ORDER BY s.request_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS BIGINT) AS base
  FROM spawn_ok s
  LEFT JOIN (SELECT encounter_id, max(entity_id) AS top FROM roster GROUP BY encounter_id) t
    ON t.encounter_id = s.encounter_id
),
spawned AS (
  SELECT encounter_id, CAST(base + i AS BIGINT) AS entity_id, 'creature' AS kind,
         CASE WHEN amount = 1 THEN name ELSE name || ' ' || CAST(i AS VARCHAR) END AS name,
         armor_class, hitpoints, request_id
  FROM (SELECT *, unnest(generate_series(1, amount)) AS i FROM spawn_base)
),
known AS (
  SELECT encounter_id, kind, entity_id, name, armor_class, hitpoints,
         CAST(NULL AS BIGINT) AS spawn_request_id FROM roster
  UNION ALL
  SELECT encounter_id, kind, entity_id, name, armor_class, hitpoints, request_id FROM spawned
),
mreq AS (
  SELECT DISTINCT ON (op, request_id) * FROM (
    SELECT encounter_id, kind, entity_id, request_id, ts, 'enrol' AS op, initiative,
           (entity_id IS NULL OR initiative IS NULL OR initiative NOT BETWEEN 1 AND 30) AS invalid
    FROM enrol_requests
    UNION ALL
    SELECT encounter_id, kind, entity_id, request_id, ts, 'withdraw', NULL, false
    FROM withdraw_requests
    UNION ALL
    SELECT encounter_id, 'creature', entity_id, request_id, ts, 'delete', NULL, false
    FROM delete_requests)
),
mpre AS (
  SELECT m.*, CASE WHEN m.invalid THEN 'invalid'
                   WHEN k.entity_id IS NULL THEN 'unknown_entity'
                   WHEN m.request_id < k.spawn_request_id THEN 'not_yet_spawned' END AS pre
  FROM mreq m LEFT JOIN known k
    ON k.encounter_id = m.encounter_id AND k.kind = m.kind AND k.entity_id = m.entity_id
),
mnum AS (
  SELECT *, row_number() OVER (PARTITION BY encounter_id, kind, entity_id ORDER BY request_id) AS i
  FROM mpre WHERE pre IS NULL
),
mfold AS (
  WITH RECURSIVE f(encounter_id, kind, entity_id, i, state, reason) AS (
    SELECT DISTINCT encounter_id, kind, entity_id, CAST(0 AS BIGINT), 'available', CAST(NULL AS VARCHAR)
    FROM mnum
    UNION ALL
    SELECT f.encounter_id, f.kind, f.entity_id, n.i,
           CASE WHEN f.state = 'deleted' THEN 'deleted'
                WHEN n.op = 'enrol' THEN 'active'
                WHEN n.op = 'withdraw' THEN 'available'
                WHEN n.op = 'delete' AND f.state = 'available' THEN 'deleted'
                ELSE f.state END,
           CASE WHEN f.state = 'deleted' THEN 'deleted'
                WHEN n.op = 'enrol' AND f.state = 'active' THEN 'already_active'
                WHEN n.op = 'withdraw' AND f.state = 'available' THEN 'not_active'
                WHEN n.op = 'delete' AND f.state = 'active' THEN 'active' END
    FROM f JOIN mnum n
      ON n.encounter_id = f.encounter_id AND n.kind = f.kind AND n.entity_id = f.entity_id
     AND n.i = f.i + 1
  )
  SELECT * FROM f WHERE i > 0
),
replayed AS (
  SELECT m.encounter_id, m.kind, m.entity_id, m.request_id, m.ts, m.op, m.initiative, m.pre AS reason
  FROM mpre m WHERE m.pre IS NOT NULL
  UNION ALL
  SELECT n.encounter_id, n.kind, n.entity_id, n.request_id, n.ts, n.op, n.initiative, f.reason
  FROM mnum n JOIN mfold f
    ON f.encounter_id = n.encounter_id AND f.kind = n.kind AND f.entity_id = n.entity_id AND f.i = n.i
),
switches AS (
  SELECT * FROM replayed WHERE reason IS NULL AND op IN ('enrol', 'withdraw')
),
stays AS (
  SELECT e.encounter_id, e.kind, e.entity_id, e.request_id AS enrol_request_id, e.ts AS enrol_ts,
         e.initiative,
         (SELECT min(w.request_id) FROM switches w
           WHERE w.op = 'withdraw' AND w.encounter_id = e.encounter_id AND w.kind = e.kind
             AND w.entity_id = e.entity_id AND w.request_id > e.request_id) AS withdraw_request_id
  FROM switches e WHERE e.op = 'enrol'
),
stays_ts AS (
  SELECT s.*, w.ts AS withdraw_ts
  FROM stays s LEFT JOIN switches w ON w.request_id = s.withdraw_request_id AND w.op = 'withdraw'
),
deleted AS (
  SELECT encounter_id, entity_id, request_id FROM replayed WHERE reason IS NULL AND op = 'delete'
),
participants AS (
  SELECT * FROM stays_ts WHERE withdraw_request_id IS NULL
),
baseline AS (
  SELECT encounter_id, kind, entity_id, hitpoints,
         CASE WHEN spawn_request_id IS NULL THEN 'stored' ELSE 'spawned' END AS source,
         spawn_request_id AS request_id
  FROM known
),
stay_changes AS (
  SELECT c.request_id, s.encounter_id, s.kind, s.entity_id, s.enrol_request_id, c.ts, c.delta,
         b.hitpoints AS start_hp,
         row_number() OVER (PARTITION BY s.encounter_id, s.kind, s.entity_id, s.enrol_request_id
                            ORDER BY c.request_id) AS i
  FROM (SELECT DISTINCT ON (request_id) * FROM hp_changes WHERE delta IS NOT NULL) c
  JOIN stays_ts s ON s.encounter_id = c.encounter_id AND s.kind = c.kind AND s.entity_id = c.entity_id
   AND c.request_id > s.enrol_request_id
   AND (s.withdraw_request_id IS NULL OR c.request_id < s.withdraw_request_id)
  JOIN baseline b ON b.encounter_id = s.encounter_id AND b.kind = s.kind AND b.entity_id = s.entity_id
),
history AS (
  WITH RECURSIVE h(request_id, encounter_id, kind, entity_id, enrol_request_id, ts, delta, previous,
                   hitpoints, i) AS (
    SELECT request_id, encounter_id, kind, entity_id, enrol_request_id, ts, delta, start_hp,
           CASE WHEN delta < 0 THEN greatest(0, start_hp + delta) ELSE start_hp + delta END, i
    FROM stay_changes WHERE i = 1
    UNION ALL
    SELECT c.request_id, c.encounter_id, c.kind, c.entity_id, c.enrol_request_id, c.ts, c.delta,
           h.hitpoints,
           CASE WHEN c.delta < 0 THEN greatest(0, h.hitpoints + c.delta)
                ELSE h.hitpoints + c.delta END, c.i
    FROM h JOIN stay_changes c
      ON c.encounter_id = h.encounter_id AND c.kind = h.kind AND c.entity_id = h.entity_id
     AND c.enrol_request_id = h.enrol_request_id AND c.i = h.i + 1
  )
  SELECT * FROM h
),
final_hp AS (
  SELECT p.encounter_id, p.kind, p.entity_id,
         coalesce(l.hitpoints, b.hitpoints) AS hitpoints,
         coalesce(l.changes, 0) AS changes,
         CASE WHEN coalesce(l.hitpoints, b.hitpoints) > 0 THEN 'alive' ELSE 'down' END AS status
  FROM participants p
  JOIN baseline b ON b.encounter_id = p.encounter_id AND b.kind = p.kind AND b.entity_id = p.entity_id
  LEFT JOIN (SELECT encounter_id, kind, entity_id, enrol_request_id,
                    arg_max(hitpoints, request_id) AS hitpoints, count(*) AS changes
             FROM history GROUP BY ALL) l
    ON l.encounter_id = p.encounter_id AND l.kind = p.kind AND l.entity_id = p.entity_id
   AND l.enrol_request_id = p.enrol_request_id
),
turn_order AS (
  SELECT encounter_id, kind, entity_id, initiative, enrol_request_id AS entry_seq,
         CAST(row_number() OVER (PARTITION BY encounter_id
                                 ORDER BY initiative DESC, enrol_request_id) AS BIGINT) AS pos,
         count(*) OVER (PARTITION BY encounter_id) AS n
  FROM participants
),
board AS (
  SELECT t.encounter_id, t.pos, t.kind, t.entity_id, k.name, k.armor_class, t.initiative,
         f.hitpoints, f.status
  FROM turn_order t
  JOIN known k ON k.encounter_id = t.encounter_id AND k.kind = t.kind AND k.entity_id = t.entity_id
  JOIN final_hp f ON f.encounter_id = t.encounter_id AND f.kind = t.kind AND f.entity_id = t.entity_id
),
snap_cur AS (
  SELECT * FROM snapshot_rows
  QUALIFY saved_at = max(saved_at) OVER (PARTITION BY encounter_id)
),
snap_all_keys AS (
  SELECT *, CASE WHEN regexp_full_match(body, '-?[0-9]+(\.[0-9]+)?')
                 THEN TRY_CAST(regexp_extract(body, '^(-?[0-9]+)', 1) AS BIGINT) END AS v
  FROM (SELECT *, regexp_replace(CASE WHEN tagged THEN left(t, length(t) - 1) ELSE t END,
                                 '^\s+|\s+$', '', 'g') AS body
        FROM (SELECT *, regexp_replace(id, '^\s+|\s+$', '', 'g') AS t,
                     coalesce(regexp_replace(id, '^\s+|\s+$', '', 'g') LIKE '%C'
                              OR regexp_replace(id, '^\s+|\s+$', '', 'g') LIKE '%c', false) AS tagged
              FROM snapshot_rows))
),
snap_ids AS (
  SELECT encounter_id, saved_at, row_pos,
         CASE WHEN v >= 1 THEN CASE WHEN tagged THEN 'creature' ELSE 'character' END END AS kind,
         CASE WHEN v >= 1 THEN v END AS entity_id
  FROM snap_all_keys
),
snap_checked AS (
  SELECT c.*, i.kind, i.entity_id,
         CASE WHEN i.entity_id IS NULL THEN 'bad_id'
              WHEN c.armor_class IS NULL OR c.hitpoints IS NULL OR c.initiative IS NULL
                THEN 'missing_value' END AS r0
  FROM snap_cur c JOIN snap_ids i
    ON i.encounter_id = c.encounter_id AND i.saved_at = c.saved_at AND i.row_pos = c.row_pos
),
snap_class AS (
  SELECT s.*, CASE WHEN s.r0 IS NOT NULL THEN s.r0 WHEN d.n > 1 THEN 'duplicate_key' END AS reason
  FROM snap_checked s LEFT JOIN (
    SELECT encounter_id, kind, entity_id, count(*) AS n FROM snap_checked WHERE r0 IS NULL
    GROUP BY ALL) d
    ON d.encounter_id = s.encounter_id AND d.kind = s.kind AND d.entity_id = s.entity_id
),
restored AS (
  SELECT encounter_id, saved_at, kind, entity_id, name, armor_class, hitpoints, initiative, row_pos,
         CAST(row_number() OVER (PARTITION BY encounter_id ORDER BY row_pos) AS BIGINT) AS pos,
         coalesce(row_pos = min(CASE WHEN coalesce(indicator, '') LIKE '%➤%' THEN row_pos END)
                              OVER (PARTITION BY encounter_id), false) AS is_current
  FROM snap_class WHERE reason IS NULL
),
requests AS (
  SELECT 'enrol' AS request_type, request_id, encounter_id, ts, received_at, session_id FROM enrol_requests
  UNION ALL SELECT 'withdraw', request_id, encounter_id, ts, received_at, session_id FROM withdraw_requests
  UNION ALL SELECT 'spawn', request_id, encounter_id, ts, received_at, session_id FROM spawn_requests
  UNION ALL SELECT 'delete', request_id, encounter_id, ts, received_at, session_id FROM delete_requests
  UNION ALL SELECT 'hp', request_id, encounter_id, ts, received_at, session_id FROM hp_changes
  UNION ALL SELECT 'advance', request_id, encounter_id, ts, received_at, session_id FROM turn_advances
  UNION ALL SELECT 'control', request_id, encounter_id, ts, received_at, session_id FROM control_requests
),
ingested AS (
  SELECT request_type, request_id, any_value(encounter_id) AS encounter_id, any_value(ts) AS ts,
         min(received_at) AS received_at, count(*) AS deliveries, any_value(session_id) AS session_id
  FROM requests GROUP BY request_type, request_id
),
