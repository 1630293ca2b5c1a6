-- The usable rows of the corrected series, with their place in the calendar.
-- uses: corrected_series
SELECT *, sj_code[:4]::INT AS year, sj_code[5:]::INT AS month, year * 12 + month - 1 AS month_no
FROM corrected_series WHERE usable
