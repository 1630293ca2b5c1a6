-- The values of each series and year, a column per calendar month.
-- uses: monthly_series
PIVOT (SELECT reg_code, energy_type, sj_code[:4]::INT AS year, 'm' || sj_code[5:] AS month, value
       FROM monthly_series WHERE value IS NOT NULL)
ON month IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12')
USING max(value)
