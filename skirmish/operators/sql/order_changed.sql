-- model
before AS (SELECT encounter_id, pos, kind, entity_id FROM restored),
after AS (SELECT encounter_id, pos, kind, entity_id FROM turn_order),
ids AS (SELECT encounter_id FROM before UNION SELECT encounter_id FROM after),
sig_b AS (SELECT encounter_id, list(kind || ':' || entity_id ORDER BY pos) AS s FROM before GROUP BY 1),
sig_a AS (SELECT encounter_id, list(kind || ':' || entity_id ORDER BY pos) AS s FROM after GROUP BY 1)
SELECT i.encounter_id, coalesce(b.s, []) IS DISTINCT FROM coalesce(a.s, []) AS changed
FROM ids i LEFT JOIN sig_b b ON b.encounter_id = i.encounter_id
LEFT JOIN sig_a a ON a.encounter_id = i.encounter_id
