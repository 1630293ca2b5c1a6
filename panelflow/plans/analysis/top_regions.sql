-- The three largest producers among the subregions of each parent.
-- uses: usable_months, listed_regions
WITH candidates AS (
    SELECT coalesce(parent_code, '') AS parent_code, energy_type, year, reg_code, reg_name,
           sum(gwh) AS gwh
    FROM usable_months JOIN listed_regions USING (reg_code) GROUP BY ALL HAVING count(*) = 12
)
SELECT parent_code, energy_type, year,
       row_number() OVER (siblings ORDER BY round(gwh, 3) DESC, reg_code)::INT AS place,
       reg_code, reg_name, gwh, gwh / sum(gwh) OVER siblings AS share
FROM candidates
WINDOW siblings AS (PARTITION BY parent_code, energy_type, year)
QUALIFY place <= 3
