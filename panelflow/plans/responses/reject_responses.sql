-- The responses that cannot be used.
-- uses: decoded_responses
SELECT response_id, run_id, reg_code, energy_type, reason
FROM decoded_responses WHERE reason IS NOT NULL
