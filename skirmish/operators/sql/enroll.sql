-- model
SELECT s.encounter_id, s.kind, s.entity_id, s.enrol_request_id AS entry_seq, k.name, k.armor_class,
       b.hitpoints, s.initiative
FROM stays_ts s
JOIN known k ON k.encounter_id = s.encounter_id AND k.kind = s.kind AND k.entity_id = s.entity_id
JOIN baseline b ON b.encounter_id = s.encounter_id AND b.kind = s.kind AND b.entity_id = s.entity_id
