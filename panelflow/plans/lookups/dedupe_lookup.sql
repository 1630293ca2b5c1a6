-- The code of each region name.
-- uses: scan_region_file
SELECT reg_name, reg_code FROM scan_region_file WHERE last_for_name
