-- model
SELECT session_id, count(*) AS requests, count(DISTINCT encounter_id) AS encounters,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ingested WHERE session_id IS NOT NULL GROUP BY session_id
