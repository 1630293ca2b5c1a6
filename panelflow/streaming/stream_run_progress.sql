-- How far each run's requests are answered.
-- uses: plan_report_runs, decoded_responses
WITH pairs AS (
    SELECT run_id, energy_type, reg_code, min(fetched_at) FILTER (reason IS NULL) AS answered_at
    FROM plan_report_runs LEFT JOIN decoded_responses USING (run_id, energy_type, reg_code)
    WHERE reg_code IS NOT NULL GROUP BY ALL
), failed AS (
    SELECT run_id, count(reason) AS failures FROM decoded_responses GROUP BY run_id
)
SELECT run_id, count(reg_code)::INT AS expected, count(answered_at)::INT AS answered,
       coalesce(max(failures), 0) AS failures,
       CASE WHEN expected = answered THEN max(answered_at) END AS ready_at
FROM report_runs LEFT JOIN pairs USING (run_id) LEFT JOIN failed USING (run_id)
GROUP BY run_id
