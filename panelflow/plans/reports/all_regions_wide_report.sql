-- The content of the wide reports over all regions.
-- uses: wide_cells(all_region_rows)
SELECT * EXCLUDE (run_id) FROM wide_cells
