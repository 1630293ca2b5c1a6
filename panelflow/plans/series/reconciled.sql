-- The published value of each month, for each version of a set of cells.
WITH cur AS (
    SELECT version, reg_code, energy_type, sj_code, sj_name, value, true AS present
    FROM $input JOIN energy_catalog USING (energy_type) WHERE zb_code = base || '01'
), cum AS (
    SELECT version, reg_code, energy_type, sj_code, sj_name, value, sj_code[:4] AS year
    FROM $input JOIN energy_catalog USING (energy_type) WHERE zb_code = base || '02'
), february AS (
    SELECT version, reg_code, energy_type, year, value AS feb FROM cum WHERE sj_code[5:] = '02'
), filled AS (
    SELECT version, reg_code, energy_type, sj_code, sj_name,
           CASE WHEN sj_code[5:] = '01' AND coalesce(abs(value), 0) <= 1e-12
                THEN feb * (1 / 1.85e0) ELSE value END AS total
    FROM cum LEFT JOIN february USING (version, reg_code, energy_type, year)
), lagged AS (
    SELECT *, lag(total) OVER (PARTITION BY version, reg_code, energy_type ORDER BY sj_code) AS prev
    FROM filled
), merged AS (
    SELECT version, reg_code, energy_type, sj_code, sj_code[:4] AS year, c.value AS reported, prev,
           CASE WHEN c.present THEN c.sj_name ELSE l.sj_name END AS label,
           coalesce(c.value, total - coalesce(prev, 0)) AS unrepaired
    FROM cur c FULL JOIN lagged l USING (version, reg_code, energy_type, sj_code)
), judged AS (
    SELECT *, coalesce(abs(unrepaired), 0) <= 1e-12 AND feb > 1e-12 AS repairable,
           CASE WHEN repairable AND sj_code[5:] = '01' THEN 'january_repaired'
                WHEN repairable AND sj_code[5:] = '02' THEN 'february_repaired'
                WHEN unrepaired IS NULL THEN 'none'
                WHEN reported IS NOT NULL THEN 'reported'
                WHEN prev IS NOT NULL THEN 'difference' ELSE 'cumulative' END AS method
    FROM merged LEFT JOIN february USING (version, reg_code, energy_type, year)
)
SELECT version, reg_code, energy_type, sj_code, label AS sj_name, year::INT AS year, method,
       unrepaired, feb,
       CASE method WHEN 'january_repaired' THEN feb / 1.85e0
                   WHEN 'february_repaired' THEN feb / 1.85e0 * 0.85e0
                   ELSE unrepaired END AS value,
       base || '01' AS zb_code, cn || '发电量当期值(GWh)' AS zb_name
FROM judged JOIN energy_catalog USING (energy_type)
