-- model
SELECT request_type, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS utc_day, count(*) AS total,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 300000000) AS late,
       CAST(max(epoch_us(received_at) - epoch_us(ts)) AS DOUBLE) / 1e6 AS max_delay_seconds
FROM ingested GROUP BY ALL
