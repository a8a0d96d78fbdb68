-- model
SELECT s.encounter_id, s.kind, s.entity_id, s.enrol_request_id,
       CAST(coalesce(sum(CASE WHEN h.delta < 0 THEN -h.delta ELSE 0 END), 0) AS BIGINT) AS damage_requested,
       CAST(coalesce(sum(CASE WHEN h.hitpoints < h.previous THEN h.previous - h.hitpoints ELSE 0 END), 0) AS BIGINT) AS damage_applied,
       CAST(coalesce(sum(CASE WHEN h.delta < 0 THEN -h.delta ELSE 0 END), 0)
            - coalesce(sum(CASE WHEN h.hitpoints < h.previous THEN h.previous - h.hitpoints ELSE 0 END), 0) AS BIGINT) AS overkill,
       CAST(coalesce(sum(CASE WHEN h.delta > 0 THEN h.delta ELSE 0 END), 0) AS BIGINT) AS healing,
       CAST(count(*) FILTER (WHERE h.previous > 0 AND h.hitpoints = 0) AS BIGINT) AS downs
FROM stays_ts s LEFT JOIN history h
  ON h.encounter_id = s.encounter_id AND h.kind = s.kind AND h.entity_id = s.entity_id
 AND h.enrol_request_id = s.enrol_request_id
GROUP BY s.encounter_id, s.kind, s.entity_id, s.enrol_request_id
