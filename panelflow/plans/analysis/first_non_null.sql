-- The value shown for each energy, region name and month.
-- uses: split_region
SELECT energy_type, reg_name, sj_code, arg_min(value, reg_code) AS value
FROM split_region WHERE value IS NOT NULL GROUP BY ALL
