-- The newest reading of each cell.
-- uses: readings
SELECT reg_code, energy_type, zb_code, sj_code, sj_name, value, fetched_at, fetch_id
FROM readings
QUALIFY row_number() OVER (PARTITION BY reg_code, energy_type, zb_code, sj_code
                           ORDER BY fetched_at DESC, fetch_id DESC) = 1
