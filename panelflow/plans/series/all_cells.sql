-- All cells in force, as a single version.
-- uses: latest_observations
SELECT *, 'all' AS version FROM latest_observations
