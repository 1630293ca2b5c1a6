-- Every output of the valid reports, and the size of its file.
-- uses: zones(requested_series), check_report_runs, run_arguments
WITH sizes AS (
    SELECT run_id, energy_type, tag, layout, save_long,
           count(DISTINCT sj_code) AS months,
           count(DISTINCT sj_code) FILTER (value IS NOT NULL) AS valued_months,
           count(DISTINCT reg_name) FILTER (value IS NOT NULL) AS valued_names,
           count(DISTINCT (reg_name, sj_code)) FILTER (value IS NOT NULL) AS shown_values,
           coalesce(sum(listings), 0)::BIGINT AS long_lines,
           coalesce(sum(listings) FILTER (value IS NOT NULL), 0)::BIGINT AS long_values
    FROM check_report_runs JOIN run_arguments USING (run_id)
    LEFT JOIN zones USING (run_id, energy_type)
    WHERE status = 'ok' GROUP BY ALL
)
SELECT run_id, energy_type, 'WIDE' AS kind, tag, 2 + 2 * valued_names AS line_count,
       (1 + months)::INT AS column_count, shown_values AS value_count
FROM sizes WHERE layout = 'wide'
UNION ALL
SELECT run_id, energy_type, 'VERTICAL', tag, valued_months, (2 + valued_names)::INT, shown_values
FROM sizes WHERE layout = 'vertical'
UNION ALL
SELECT run_id, energy_type, 'CUR_GWh_LONG', tag, long_lines, 8, long_values FROM sizes WHERE save_long
