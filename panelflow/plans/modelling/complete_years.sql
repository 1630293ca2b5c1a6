-- The months of the years with twelve usable ones, and each month's share of its year.
-- uses: usable_months
SELECT *, sum(gwh) OVER in_year AS year_gwh, gwh / year_gwh AS share
FROM usable_months
WINDOW in_year AS (PARTITION BY reg_code, energy_type, year)
QUALIFY count(*) OVER in_year = 12
