-- The published value of each series and month.
-- uses: reconciled(all_cells)
SELECT reg_code, energy_type, sj_code, sj_name, value, zb_code, zb_name FROM reconciled
