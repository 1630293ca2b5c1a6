-- The cells in force of the default report period.
-- uses: latest_observations
SELECT *, '2011-2023' AS version FROM latest_observations WHERE sj_code BETWEEN '201101' AND '202312'
