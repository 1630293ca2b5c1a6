-- Each usable month against earlier ones.
-- uses: usable_months
WITH summed AS (
    SELECT *, CASE WHEN lag(month_no, 11) OVER series = month_no - 11
                   THEN sum(gwh) OVER (series ROWS 11 PRECEDING) END AS trailing_gwh
    FROM usable_months
    WINDOW series AS (PARTITION BY reg_code, energy_type ORDER BY month_no)
)
SELECT s.reg_code, s.energy_type, s.sj_code, s.gwh, s.gwh / m.gwh AS month_factor,
       s.gwh / y.gwh AS year_factor, s.trailing_gwh, s.trailing_gwh / y.trailing_gwh AS trailing_factor
FROM summed s
LEFT JOIN summed m
    ON m.reg_code = s.reg_code AND m.energy_type = s.energy_type AND m.month_no = s.month_no - 1
LEFT JOIN summed y
    ON y.reg_code = s.reg_code AND y.energy_type = s.energy_type AND y.month_no = s.month_no - 12
