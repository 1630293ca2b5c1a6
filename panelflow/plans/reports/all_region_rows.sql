-- One report per energy, and the rows of all listed regions.
-- uses: zones(default_period_series)
SELECT *, 0 AS run_id, reg_code AS priority FROM zones
UNION ALL BY NAME SELECT 0 AS run_id, energy_type, '2011-2023' AS time_label FROM energy_catalog
