-- model
SELECT s.encounter_id, s.kind, s.entity_id, s.withdraw_request_id,
       coalesce((SELECT arg_max(h.hitpoints, h.request_id) FROM history h
                 WHERE h.encounter_id = s.encounter_id AND h.kind = s.kind
                   AND h.entity_id = s.entity_id AND h.enrol_request_id = s.enrol_request_id),
                b.hitpoints) AS hitpoints_before,
       b.hitpoints AS hitpoints_after,
       NOT EXISTS (SELECT 1 FROM stays_ts o
                   WHERE o.encounter_id = s.encounter_id
                     AND o.enrol_request_id <= s.withdraw_request_id
                     AND (o.withdraw_request_id IS NULL
                          OR o.withdraw_request_id > s.withdraw_request_id)) AS emptied
FROM stays_ts s
JOIN baseline b ON b.encounter_id = s.encounter_id AND b.kind = s.kind AND b.entity_id = s.entity_id
WHERE s.withdraw_request_id IS NOT NULL
