-- model
SELECT r.encounter_id, r.kind, r.entity_id, r.name, r.armor_class, r.hitpoints, r.sheet_row
FROM roster r
WHERE EXISTS (SELECT 1 FROM hp_changes c WHERE c.encounter_id = r.encounter_id
                AND c.kind = r.kind AND c.entity_id = r.entity_id)
