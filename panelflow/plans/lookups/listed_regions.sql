-- The name and parent of each listed code.
-- uses: scan_region_file
SELECT reg_code, reg_name, parent_code FROM scan_region_file WHERE last_for_code
