-- The cells that answer each valid report, within the run's months. The version is the run.
-- uses: check_report_runs, plan_report_runs, newest_answers, responses_to_long
WITH requests AS (
    SELECT DISTINCT run_id, response_id, from_month, to_month
    FROM plan_report_runs
    JOIN check_report_runs USING (run_id, energy_type)
    JOIN newest_answers USING (run_id, energy_type, reg_code)
    WHERE status = 'ok'
)
SELECT run_id AS version, n.*
FROM requests JOIN responses_to_long n USING (response_id)
WHERE sj_code SIMILAR TO '\d{4}(0[1-9]|1[0-2])'
  AND coalesce(sj_code BETWEEN from_month AND to_month, true)
QUALIFY row_number() OVER (PARTITION BY response_id, zb_code, sj_code
                           ORDER BY value IS NULL, node_pos) = 1
