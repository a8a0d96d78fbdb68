-- model
SELECT encounter_id,
       count(*) FILTER (WHERE kind = 'character' AND status = 'alive') AS characters_up,
       count(*) FILTER (WHERE kind = 'character' AND status = 'down') AS characters_down,
       count(*) FILTER (WHERE kind = 'creature' AND status = 'alive') AS creatures_up,
       count(*) FILTER (WHERE kind = 'creature' AND status = 'down') AS creatures_down
FROM final_hp GROUP BY encounter_id
