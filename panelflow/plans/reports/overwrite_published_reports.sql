-- The newest output of each shared place.
-- uses: resume_report_runs, run_arguments
SELECT outdir, energy_type, tag, kind, run_id, line_count, value_count,
       count(*) OVER (PARTITION BY outdir, energy_type, tag, kind) - 1 AS replaced
FROM resume_report_runs JOIN run_arguments USING (run_id, tag)
QUALIFY row_number() OVER (PARTITION BY outdir, energy_type, tag, kind
                           ORDER BY submitted_at DESC, run_id DESC) = 1
