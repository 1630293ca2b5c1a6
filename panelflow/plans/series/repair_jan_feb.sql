-- The months that the repair sets.
-- uses: reconciled(all_cells)
SELECT reg_code, energy_type, sj_code, feb AS feb_cum, unrepaired, value
FROM reconciled WHERE method LIKE '%repaired'
