-- model
SELECT t.encounter_id, t.kind, t.entity_id, o.kind AS ahead_kind, o.entity_id AS ahead_entity_id
FROM turn_order t JOIN turn_order o
  ON o.encounter_id = t.encounter_id AND o.pos = ((t.pos - 1 + 2) % t.n) + 1
