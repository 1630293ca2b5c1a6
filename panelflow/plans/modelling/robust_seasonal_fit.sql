-- Median polish of log output: twenty steps that take out the year's and the month's median in turn.
-- uses: complete_years
WITH RECURSIVE polish AS (
    SELECT reg_code, energy_type, sj_code, year, month, gwh, ln(gwh) AS residual, 0 AS step
    FROM complete_years
    QUALIFY count(*) OVER (PARTITION BY reg_code, energy_type) >= 36
    UNION ALL
    SELECT reg_code, energy_type, sj_code, year, month, gwh,
           residual - median(residual) OVER (
               PARTITION BY reg_code, energy_type, CASE WHEN step % 2 = 0 THEN year ELSE month END),
           step + 1
    FROM polish WHERE step < 20
)
SELECT reg_code, energy_type, sj_code, gwh, gwh / exp(residual) AS expected_gwh,
       exp(residual) AS surprise
FROM polish WHERE step = 20
