-- The totals below the last known one of their year.
-- uses: align_measures
SELECT reg_code, energy_type, sj_code, cum, lag(sj_code) OVER in_year AS prev_month,
       lag(cum) OVER in_year AS prev_cum, prev_cum - cum AS decrease
FROM align_measures WHERE abs(cum) > 1e-12
WINDOW in_year AS (PARTITION BY reg_code, energy_type, sj_code[:4] ORDER BY sj_code)
QUALIFY cum < prev_cum
