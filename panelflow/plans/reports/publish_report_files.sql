-- The size and the extreme values of each published file.
-- uses: published_paths, published_values, resume_report_runs
SELECT path, run_id, line_count, column_count, value_count, min_value, max_value
FROM published_paths JOIN resume_report_runs USING (run_id, energy_type, kind)
LEFT JOIN (SELECT path, min(value) AS min_value, max(value) AS max_value FROM published_values GROUP BY ALL)
    USING (path)
