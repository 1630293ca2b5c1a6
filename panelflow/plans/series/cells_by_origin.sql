-- The cells in force in the archive, and in the responses.
-- uses: latest_observations, response_nodes
SELECT *, 'observations' AS version FROM latest_observations
UNION ALL BY NAME
SELECT *, 'responses' AS version FROM response_nodes
WHERE sj_code SIMILAR TO '\d{4}(0[1-9]|1[0-2])'
QUALIFY row_number() OVER (PARTITION BY reg_code, energy_type, zb_code, sj_code
                           ORDER BY fetched_at DESC, response_id DESC, value IS NULL, node_pos) = 1
