-- The series in GWh, with differences that restart each year.
-- uses: align_measures
WITH scaled AS (
    SELECT * REPLACE (cur * 100 AS cur, cum * 100 AS cum, feb_cum * 100 AS feb_cum)
    FROM align_measures
), filled AS (
    SELECT *, CASE WHEN has_cum AND sj_code[5:] = '01' AND coalesce(abs(cum), 0) <= 1e-12
                   THEN feb_cum * (1 / 1.85e0) ELSE cum END AS total
    FROM scaled
), lagged AS (
    SELECT *, lag(total) OVER (PARTITION BY reg_code, energy_type, sj_code[:4], has_cum
                               ORDER BY sj_code) AS prev
    FROM filled
), judged AS (
    SELECT *, coalesce(cur, total - coalesce(prev, 0)) AS unrepaired,
           sj_code[5:] <= '02' AND coalesce(abs(unrepaired), 0) <= 1e-12 AND feb_cum > 1e-12 AS repaired
    FROM lagged
)
SELECT reg_code, energy_type, sj_code,
       CASE WHEN repaired AND sj_code[5:] = '01' THEN feb_cum / 1.85e0
            WHEN repaired THEN feb_cum / 1.85e0 * 0.85e0 ELSE unrepaired END AS gwh,
       CASE WHEN repaired THEN 'repaired' WHEN gwh IS NULL THEN 'none'
            WHEN cur IS NOT NULL THEN 'reported' WHEN prev IS NOT NULL THEN 'difference'
            ELSE 'cumulative' END AS method,
       coalesce(gwh > 1e-6, false) AS usable
FROM judged
