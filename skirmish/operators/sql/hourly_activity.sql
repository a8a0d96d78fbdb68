-- model
SELECT encounter_id, timezone('UTC', date_trunc('hour', ts AT TIME ZONE 'UTC')) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE request_type = 'hp') AS hp_requests
FROM ingested GROUP BY ALL
