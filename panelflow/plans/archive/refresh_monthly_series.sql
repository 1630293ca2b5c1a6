-- The months that the latest month of fetching added or changed.
-- uses: reconciled(cells_before_and_after)
SELECT reg_code, energy_type, sj_code,
       CASE WHEN b.version IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       b.value AS old_value, a.value AS new_value
FROM (SELECT * FROM reconciled WHERE version = 'after') a
LEFT JOIN (SELECT * FROM reconciled WHERE version = 'before') b USING (reg_code, energy_type, sj_code)
WHERE b.version IS NULL OR (a.value IS NULL) <> (b.value IS NULL) OR abs(a.value - b.value) > 1e-9
