-- The growth of each total since the one before.
-- uses: fill_jan_cumulative
WITH lagged AS (
    SELECT reg_code, energy_type, sj_code, filled AS total, lag(sj_code) OVER series AS prev_month,
           filled - coalesce(lag(filled) OVER series, 0) AS diff
    FROM fill_jan_cumulative
    WINDOW series AS (PARTITION BY reg_code, energy_type ORDER BY sj_code)
)
SELECT *, CASE WHEN prev_month[:4] = sj_code[:4] THEN diff ELSE total END AS diff_yearly FROM lagged
