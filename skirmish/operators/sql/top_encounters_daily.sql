-- model
daily AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS utc_day, encounter_id, count(*) AS requests
  FROM ingested GROUP BY ALL
)
SELECT utc_day, CAST(row_number() OVER (PARTITION BY utc_day ORDER BY requests DESC, encounter_id) AS INTEGER) AS rank_no,
       encounter_id, requests
FROM daily
QUALIFY rank_no <= 10
