-- The valid wide reports and their rows.
-- uses: zones(requested_series), check_report_runs, run_arguments
WITH reports AS (
    SELECT run_id, energy_type, time_label FROM check_report_runs JOIN run_arguments USING (run_id)
    WHERE status = 'ok' AND layout = 'wide'
)
SELECT *, reg_pos AS priority FROM zones SEMI JOIN reports USING (run_id)
UNION ALL BY NAME SELECT * FROM reports
