-- The figures whose growth over a year differs from the published growth.
-- uses: latest_observations, select_measures
WITH published AS (
    SELECT reg_code, energy_type, sj_code, value AS published_pct,
           CASE zb_code WHEN base || '03' THEN 'cur' WHEN base || '04' THEN 'cum' END AS measure
    FROM latest_observations JOIN energy_catalog USING (energy_type)
), year_ago AS (
    SELECT reg_code, energy_type, printf('%06d', sj_code::INT + 100) AS sj_code, measure,
           value AS year_ago_value
    FROM select_measures
)
SELECT reg_code, energy_type, sj_code, measure, value, year_ago_value, published_pct,
       (value / year_ago_value - 1) * 100 AS computed_pct,
       year_ago_value * (1 + published_pct / 100) AS implied_value
FROM published
JOIN select_measures USING (reg_code, energy_type, sj_code, measure)
JOIN year_ago USING (reg_code, energy_type, sj_code, measure)
WHERE value > 1e-6 AND year_ago_value > 1e-6 AND abs(computed_pct - published_pct) > 1
