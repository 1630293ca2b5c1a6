-- What the published files say about each name and month.
-- uses: published_values
WITH dated AS (
    SELECT *, regexp_extract(heading, '^(\d{4})年(\d{1,2})月', ['year', 'month']) AS worded,
           CASE WHEN worded['year'] = '' THEN heading ELSE worded['year'] || lpad(worded['month'], 2, '0')
           END AS sj_code
    FROM published_values
)
SELECT energy_type, reg_name, sj_code, count(DISTINCT path) AS files, min(path) AS first_path,
       min(value) AS min_value, max(value) AS max_value, max(value) - min(value) > 1e-9 AS conflict
FROM dated WHERE sj_code SIMILAR TO '\d{4}(0[1-9]|1[0-2])'
GROUP BY energy_type, reg_name, sj_code
