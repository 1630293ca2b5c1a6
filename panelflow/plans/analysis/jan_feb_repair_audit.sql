-- The years whose first two months don't add up to the February total.
-- uses: monthly_series, align_measures
WITH months AS (
    SELECT *, sj_code[:4]::INT AS year, coalesce(abs(cur) > 1e-12, false) AS reported
    FROM monthly_series JOIN align_measures USING (reg_code, energy_type, sj_code)
)
SELECT reg_code, energy_type, year, j.value AS january, f.value AS february, f.feb_cum,
       j.value + f.value - f.feb_cum AS excess,
       j.reported AS january_reported, f.reported AS february_reported
FROM months j JOIN months f USING (reg_code, energy_type, year)
WHERE j.sj_code[5:] = '01' AND f.sj_code[5:] = '02' AND f.feb_cum > 1e-12 AND abs(excess) > 0.005
