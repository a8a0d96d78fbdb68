-- model
SELECT encounter_id, kind, entity_id, initiative, entry_seq, pos, n FROM turn_order
