-- A straight line through each series' valid ratios, read off where one is lacking.
-- uses: ratios_by_energy
WITH valid AS (
    SELECT * FROM ratios_by_energy WHERE energy_type <> 'coal' AND ratio BETWEEN 0 AND 1
), lines AS (
    SELECT reg_code, energy_type, count(*)::INT AS points, regr_slope(ratio, year) AS slope,
           regr_intercept(ratio, year) AS intercept, range(min(year), max(year) + 3) AS span
    FROM valid GROUP BY reg_code, energy_type HAVING count(*) >= 3
), years AS (
    SELECT *, unnest(span)::INT AS year FROM lines
)
SELECT reg_code, energy_type, year, points, least(1, greatest(0, intercept + slope * year)) AS ratio
FROM years ANTI JOIN valid USING (reg_code, energy_type, year)
