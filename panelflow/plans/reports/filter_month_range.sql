-- The data nodes that answer each requested name within its run's months.
-- uses: plan_report_runs, newest_answers, flatten_datanodes
SELECT DISTINCT run_id, energy_type, reg_code, reg_name, node_pos, zb_code, sj_code, value
FROM plan_report_runs
JOIN newest_answers USING (run_id, energy_type, reg_code)
JOIN flatten_datanodes USING (response_id, energy_type, reg_code)
WHERE zb_code IS NOT NULL AND sj_code SIMILAR TO '\d{4}(0[1-9]|1[0-2])'
  AND coalesce(sj_code BETWEEN from_month AND to_month, true)
