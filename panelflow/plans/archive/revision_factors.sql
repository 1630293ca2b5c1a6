-- The first and last positive reading of each reported monthly value.
-- uses: readings
SELECT reg_code, energy_type, sj_code, count(*) AS readings,
       first(value ORDER BY fetched_at, fetch_id) AS first_value, min(fetched_at) AS first_at,
       last(value ORDER BY fetched_at, fetch_id) AS last_value, max(fetched_at) AS last_at,
       last_value / first_value AS factor
FROM readings WHERE measure = 'cur' AND value > 1e-6
GROUP BY reg_code, energy_type, sj_code
