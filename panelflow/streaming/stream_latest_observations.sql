-- The figures in force after all fetches have arrived.
-- uses: latest_observations
SELECT * EXCLUDE (sj_name) FROM latest_observations
