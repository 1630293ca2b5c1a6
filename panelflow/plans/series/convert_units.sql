-- The published series in GWh.
-- uses: reconciled(cells_in_gwh)
SELECT reg_code, energy_type, sj_code, value AS gwh FROM reconciled
