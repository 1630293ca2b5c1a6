-- The values that change when months are cut before reconciling.
-- uses: reconciled(cells_by_period)
SELECT cut.version AS period, reg_code, energy_type, sj_code,
       cut.value AS cut_value, whole.value AS full_value
FROM reconciled cut JOIN reconciled whole USING (reg_code, energy_type, sj_code)
WHERE whole.version = 'all'
  AND ((cut.value IS NULL) <> (whole.value IS NULL) OR abs(cut.value - whole.value) > 1e-9)
