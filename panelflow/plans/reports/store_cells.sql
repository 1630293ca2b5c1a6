-- The merged cells within the period of each report whose arguments are valid. The version is the run.
-- uses: upsert_observations, plan_report_runs, run_arguments, run_energies, resolve_regions
WITH months AS (
    SELECT sj_code, row_number() OVER (ORDER BY sj_code DESC) AS recency
    FROM (SELECT DISTINCT sj_code FROM upsert_observations)
), reached AS (
    SELECT run_id, energy_type FROM run_energies LEFT JOIN energy_catalog USING (energy_type)
    QUALIFY bool_and(base IS NOT NULL) OVER (PARTITION BY run_id ORDER BY energy_pos)
), requests AS (
    SELECT DISTINCT run_id, energy_type, reg_code, time_label, from_month, to_month
    FROM plan_report_runs SEMI JOIN reached USING (run_id, energy_type)
    WHERE run_id IN (SELECT run_id FROM run_arguments WHERE layout IN ('wide', 'vertical'))
      AND run_id NOT IN (SELECT run_id FROM resolve_regions WHERE reg_code IS NULL)
)
SELECT run_id AS version, reg_code, energy_type, zb_code, sj_code, '' AS sj_name, value
FROM requests JOIN upsert_observations USING (reg_code, energy_type) JOIN months USING (sj_code)
WHERE CASE WHEN from_month IS NOT NULL THEN sj_code BETWEEN from_month AND to_month
           WHEN time_label SIMILAR TO '\d{4}' THEN sj_code[:4] = time_label
           WHEN time_label SIMILAR TO 'LAST\d{1,4}' THEN recency <= TRY_CAST(time_label[5:] AS INT)
           ELSE true END
