-- The two measures of each month, and the February total of its year.
-- uses: latest_observations
WITH months AS (
    SELECT reg_code, energy_type, sj_code,
           bool_or(zb_code = base || '01') AS has_cur, bool_or(zb_code = base || '02') AS has_cum,
           max(value) FILTER (zb_code = base || '01') AS cur,
           max(value) FILTER (zb_code = base || '02') AS cum
    FROM latest_observations JOIN energy_catalog USING (energy_type)
    WHERE zb_code IN (base || '01', base || '02')
    GROUP BY ALL
)
SELECT *, max(cum) FILTER (sj_code[5:] = '02')
              OVER (PARTITION BY reg_code, energy_type, sj_code[:4]) AS feb_cum
FROM months
