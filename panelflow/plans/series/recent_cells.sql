-- The cells in force of the latest 13 months.
-- uses: latest_observations
SELECT *, 'LAST13' AS version FROM latest_observations
QUALIFY dense_rank() OVER (ORDER BY sj_code DESC) <= 13
