-- The indicators that each request needs.
-- uses: plan_report_runs
SELECT DISTINCT run_id, energy_type, reg_code, unnest(['cur', 'cum']) AS measure,
       base || unnest(['01', '02']) AS zb_code
FROM plan_report_runs JOIN energy_catalog USING (energy_type)
WHERE reg_code IS NOT NULL
