-- The content of all long exports.
-- uses: zones(requested_series), run_arguments
WITH repeated AS (
    SELECT *, unnest(range(listings)) FROM zones JOIN run_arguments USING (run_id) WHERE save_long
)
SELECT run_id, reg_code, energy_type, sj_code, nullif(sj_name, '') AS sj_name, value,
       zb_code, zb_name, reg_name
FROM repeated
