-- model
SELECT encounter_id, kind, entity_id, enrol_request_id, enrol_ts, initiative, withdraw_request_id,
       withdraw_ts
FROM stays_ts
