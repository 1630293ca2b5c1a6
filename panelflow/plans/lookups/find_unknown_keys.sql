-- The keys that neither the region file nor the catalog knows.
-- uses: run_names, run_energies, scan_region_file
WITH used(source, kind, key, id) AS (
    SELECT 'report_runs', 'reg_name', reg_name, run_id FROM run_names
    UNION SELECT 'report_runs', 'energy_type', energy_type, run_id FROM run_energies
    UNION SELECT 'responses', 'reg_code', reg_code, response_id FROM responses
    UNION SELECT 'responses', 'energy_type', energy_type, response_id FROM responses
    UNION SELECT 'observations', 'reg_code', reg_code, fetch_id FROM observations
    UNION SELECT 'observations', 'energy_type', energy_type, fetch_id FROM observations
    UNION SELECT 'ratio_files', 'reg_code', reg_code, file_id FROM ratio_files
), known(kind, key) AS (
    SELECT 'reg_name', reg_name FROM scan_region_file
    UNION SELECT 'reg_code', reg_code FROM scan_region_file
    UNION SELECT 'energy_type', energy_type FROM energy_catalog
)
SELECT source, kind, key AS unknown_key, count(*) AS uses
FROM used ANTI JOIN known USING (kind, key)
WHERE key IS NOT NULL
GROUP BY ALL
