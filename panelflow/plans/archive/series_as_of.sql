-- The series as known at the end of each year of fetching.
-- uses: reconciled(cells_by_vintage)
SELECT version AS vintage, reg_code, energy_type, sj_code, value FROM reconciled
