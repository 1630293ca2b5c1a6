-- Whether each energy of each run can be reported.
-- uses: run_arguments, run_energies, resolve_regions, plan_report_runs, newest_answers
WITH reports AS (
    SELECT run_id, energy_type, min(energy_pos) AS energy_pos FROM run_energies GROUP BY ALL
), unlisted AS (
    SELECT run_id, arg_min(reg_name, reg_pos) AS unknown_name
    FROM resolve_regions WHERE reg_code IS NULL GROUP BY ALL
), unanswered AS (
    SELECT run_id, energy_type, arg_min(reg_name, reg_pos) AS unanswered_name
    FROM plan_report_runs ANTI JOIN newest_answers USING (run_id, energy_type, reg_code)
    GROUP BY ALL
), judged AS (
    SELECT *,
           CASE WHEN layout NOT IN ('wide', 'vertical') THEN 'bad_layout'
                WHEN len(names) = 0 THEN 'no_regions'
                WHEN unknown_name IS NOT NULL THEN 'unknown_region'
                WHEN bool_or(base IS NULL OR unanswered_name IS NOT NULL) OVER (
                    PARTITION BY run_id ORDER BY energy_pos
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'not_reached'
                WHEN base IS NULL THEN 'unknown_energy'
                WHEN unanswered_name IS NOT NULL THEN 'no_response'
                ELSE 'ok' END AS status
    FROM reports JOIN run_arguments USING (run_id)
    LEFT JOIN unlisted USING (run_id)
    LEFT JOIN unanswered USING (run_id, energy_type)
    LEFT JOIN energy_catalog USING (energy_type)
)
SELECT run_id, energy_type, energy_pos, status,
       CASE status WHEN 'unknown_region' THEN unknown_name
                   WHEN 'no_response' THEN unanswered_name END AS culprit
FROM judged
