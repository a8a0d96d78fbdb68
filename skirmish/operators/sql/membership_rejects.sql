-- model
SELECT op AS request_type, request_id, encounter_id, reason FROM replayed WHERE reason IS NOT NULL
