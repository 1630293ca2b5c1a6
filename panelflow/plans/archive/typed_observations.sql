-- Each archive row once, with its number and measure.
SELECT DISTINCT o.*,
       CASE WHEN regexp_full_match(raw_value, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
                 AND isfinite(try_cast(raw_value AS DOUBLE)) THEN try_cast(raw_value AS DOUBLE)
       END AS value,
       CASE zb_code WHEN base || '01' THEN 'cur' WHEN base || '02' THEN 'cum' ELSE 'other'
       END AS measure,
       zb_code IS NOT NULL AND sj_code SIMILAR TO '\d{4}(0[1-9]|1[0-2])' AS is_cell
FROM observations o LEFT JOIN energy_catalog USING (energy_type)
