-- model
SELECT encounter_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE request_type = 'enrol') AS n_enrol,
       count(*) FILTER (WHERE request_type = 'withdraw') AS n_withdraw,
       count(*) FILTER (WHERE request_type = 'spawn') AS n_spawn,
       count(*) FILTER (WHERE request_type = 'delete') AS n_delete,
       count(*) FILTER (WHERE request_type = 'hp') AS n_hp,
       count(*) FILTER (WHERE request_type = 'advance') AS n_advance,
       count(*) FILTER (WHERE request_type = 'control') AS n_control
FROM ingested GROUP BY encounter_id
