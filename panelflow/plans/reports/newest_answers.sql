-- The newest accepted response to each request of a run.
-- uses: decoded_responses
SELECT run_id, energy_type, reg_code, response_id, fetched_at
FROM decoded_responses WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY run_id, energy_type, reg_code
                           ORDER BY fetched_at DESC, response_id DESC) = 1
