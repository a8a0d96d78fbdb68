-- model
SELECT request_type, request_id, encounter_id, ts, received_at, deliveries, session_id FROM ingested
