-- The values before January and February are repaired.
-- uses: reconciled(all_cells)
SELECT reg_code, energy_type, sj_code, unrepaired AS value FROM reconciled
