-- The rows of every report, answered from all stored figures.
-- uses: zones(store_series)
SELECT run_id, energy_type, reg_name, zone, sj_code, reg_code, value FROM zones
