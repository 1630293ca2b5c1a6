-- The monthly values and totals in force.
-- uses: latest_observations
SELECT reg_code, energy_type, sj_code,
       CASE WHEN zb_code = base || '01' THEN 'cur' ELSE 'cum' END AS measure, value
FROM latest_observations JOIN energy_catalog USING (energy_type)
WHERE zb_code IN (base || '01', base || '02')
