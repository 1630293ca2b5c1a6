-- Output per quarter and per year.
-- uses: corrected_series
WITH dated AS (
    SELECT *, sj_code[:4]::INT AS year, (sj_code[5:]::INT + 2) // 3 AS part FROM corrected_series
)
SELECT reg_code, energy_type, year, coalesce(part, 0) AS quarter,
       count(*) FILTER (usable)::INT AS months,
       count(*) FILTER (usable AND method <> 'reported')::INT AS derived,
       sum(gwh) FILTER (usable) AS gwh,
       months = CASE WHEN part IS NULL THEN 12 ELSE 3 END AS complete
FROM dated GROUP BY reg_code, energy_type, year, ROLLUP (part)
