-- The least-squares growth of each series, with a constant per calendar month.
-- uses: usable_months
WITH centred AS (
    SELECT reg_code, energy_type, ln(gwh) - avg(ln(gwh)) OVER same_month AS y,
           month_no / 12 - avg(month_no / 12) OVER same_month AS t
    FROM usable_months WHERE method = 'reported'
    WINDOW same_month AS (PARTITION BY reg_code, energy_type, month)
), fitted AS (
    SELECT *, sum(t * y) OVER series / sum(t * t) OVER series AS slope
    FROM centred WINDOW series AS (PARTITION BY reg_code, energy_type)
)
SELECT reg_code, energy_type, count(*)::INT AS months, exp(max(slope)) AS yearly_factor,
       exp(sqrt(avg((y - slope * t) ^ 2))) AS scatter_factor
FROM fitted GROUP BY ALL HAVING count(*) >= 36
