-- The months more than three times off the median of their neighbours.
-- uses: usable_months
WITH judged AS (
    SELECT u.reg_code, u.energy_type, u.sj_code, u.gwh, u.method, median(n.gwh) AS typical_gwh
    FROM usable_months u JOIN usable_months n
        ON n.reg_code = u.reg_code AND n.energy_type = u.energy_type
       AND abs(n.month_no - u.month_no) BETWEEN 1 AND 6
    GROUP BY ALL HAVING count(*) >= 6
)
SELECT reg_code, energy_type, sj_code, gwh, typical_gwh,
       CASE WHEN gwh > typical_gwh THEN 'high' ELSE 'low' END AS direction, method
FROM judged WHERE greatest(gwh, typical_gwh) / least(gwh, typical_gwh) > 3 + 1e-9
