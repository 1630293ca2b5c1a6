-- The unexplained growth between two totals, shared among the months without a value.
WITH anchors AS (
    SELECT reg_code, energy_type, sj_code AS closing_month,
           cum - lag(cum, 1, 0) OVER in_year AS growth,
           range(lag(sj_code[5:]::INT, 1, 0) OVER in_year + 1, sj_code[5:]::INT + 1) AS months
    FROM $input WHERE cum > 1e-12
    WINDOW in_year AS (PARTITION BY reg_code, energy_type, sj_code[:4] ORDER BY sj_code)
), calendar AS (
    SELECT * EXCLUDE (months), closing_month[:4] || lpad(unnest(months)::TEXT, 2, '0') AS sj_code
    FROM anchors
), weighted AS (
    SELECT *, CASE WHEN cur > 1e-12 THEN NULL WHEN sj_code[5:] = '02' THEN 0.85e0 ELSE 1 END AS weight
    FROM calendar LEFT JOIN $input USING (reg_code, energy_type, sj_code)
), shared AS (
    SELECT *, growth - sum(CASE WHEN cur > 1e-12 THEN cur ELSE 0 END) OVER stretch AS remainder,
           count(weight) OVER stretch AS holes, sum(weight) OVER stretch AS weights
    FROM weighted
    WINDOW stretch AS (PARTITION BY reg_code, energy_type, closing_month)
)
SELECT reg_code, energy_type, sj_code, holes::INT AS holes, remainder * weight / weights AS value
FROM shared WHERE weight IS NOT NULL AND remainder > 0.005
