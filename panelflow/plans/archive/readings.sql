-- The deciding row of each cell in each fetch.
-- uses: typed_observations
SELECT * FROM typed_observations
WHERE is_cell
QUALIFY row_number() OVER (PARTITION BY reg_code, energy_type, zb_code, sj_code, fetched_at, fetch_id
                           ORDER BY value IS NULL, node_pos) = 1
