-- The rows of every valid report.
-- uses: zones(requested_series)
SELECT run_id, energy_type, reg_name, zone, sj_code, reg_code, sj_name, value, zb_code, zb_name
FROM zones
