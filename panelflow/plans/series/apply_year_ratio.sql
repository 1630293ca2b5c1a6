-- The split region's series times the ratio of each year.
-- uses: reconciled(all_cells), east_ratios
SELECT reg_code, energy_type, sj_code, value, ratio, value * coalesce(ratio, 1) AS east
FROM reconciled LEFT JOIN east_ratios USING (energy_type, year)
WHERE reg_code = '150000'
