-- The published series of the listed regions.
-- uses: reconciled(all_cells), listed_regions
SELECT * FROM reconciled JOIN listed_regions USING (reg_code)
