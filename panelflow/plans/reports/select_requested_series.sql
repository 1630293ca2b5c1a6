-- The response that answers each request.
-- uses: plan_report_runs, newest_answers
SELECT run_id, energy_type, reg_code, fetched_at, response_id
FROM newest_answers SEMI JOIN plan_report_runs USING (run_id, energy_type, reg_code)
