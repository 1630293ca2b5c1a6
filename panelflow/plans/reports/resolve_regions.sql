-- The code of each listed name.
-- uses: run_names, scan_region_file
SELECT run_id, reg_pos, reg_name, reg_code
FROM run_names LEFT JOIN (SELECT * FROM scan_region_file WHERE last_for_name) USING (reg_name)
