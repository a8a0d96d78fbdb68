-- model
SELECT encounter_id, kind, count(*) AS entities, CAST(sum(hitpoints) AS BIGINT) AS total_hitpoints,
       min(armor_class) AS min_armor, max(armor_class) AS max_armor,
       avg(armor_class) AS avg_armor
FROM roster GROUP BY encounter_id, kind
