-- Filing the responses changes nothing about them.
SELECT response_id, run_id, fetched_at, reg_code, energy_type, time_value, http_status, body
FROM responses
