-- Each year's usable months against its December total.
-- uses: corrected_series, align_measures
WITH years AS (
    SELECT reg_code, energy_type, sj_code[:4]::INT AS year, count(*) FILTER (usable)::INT AS months,
           sum(gwh) FILTER (usable) AS sum_gwh,
           max(100 * cum) FILTER (sj_code[5:] = '12' AND cum > 1e-12) AS december_gwh
    FROM corrected_series JOIN align_measures USING (reg_code, energy_type, sj_code) GROUP BY ALL
)
SELECT *, sum_gwh / december_gwh AS ratio,
       CASE WHEN december_gwh IS NULL THEN 'no_total' WHEN months < 12 THEN 'incomplete'
            WHEN abs(ratio - 1) > 0.01 + 1e-9 THEN 'mismatch' ELSE 'ok' END AS status
FROM years
