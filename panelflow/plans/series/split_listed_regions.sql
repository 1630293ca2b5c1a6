-- The series of regions with ratio files, split by their own ratios.
-- uses: reconciled(all_cells), ratios_by_energy
SELECT reg_code, energy_type, sj_code, value, ratio,
       CASE WHEN file_id IS NULL THEN 'no_line' WHEN ratio IS NULL THEN 'no_number'
            WHEN ratio NOT BETWEEN 0 AND 1 THEN 'out_of_range' ELSE 'ok' END AS ratio_status,
       value * ratio AS east, value - east AS west
FROM reconciled LEFT JOIN ratios_by_energy USING (reg_code, energy_type, year)
WHERE reg_code IN (SELECT reg_code FROM ratios_by_energy)
