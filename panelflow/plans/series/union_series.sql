-- The series from the archive and from the responses.
-- uses: reconciled(cells_by_origin)
SELECT version AS origin, reg_code, energy_type, sj_code, value FROM reconciled
