-- The series of all listed regions, reconciled within the default period.
-- uses: reconciled(default_period_cells), listed_regions
SELECT * FROM reconciled JOIN listed_regions USING (reg_code)
