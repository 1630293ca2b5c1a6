-- The lines and cells of wide reports. Each report also has a row without a month.
WITH months AS (
    SELECT run_id, energy_type, sj_code, coalesce(min(nullif(sj_name, '')), sj_code) AS heading,
           row_number() OVER (PARTITION BY run_id, energy_type ORDER BY sj_code)::INT AS col_no
    FROM $input WHERE sj_code IS NOT NULL GROUP BY run_id, energy_type, sj_code
), shown AS (
    SELECT run_id, energy_type, reg_name, zb_name, sj_code, arg_min(value, priority) AS value
    FROM $input WHERE value IS NOT NULL GROUP BY ALL
), blocks AS (
    SELECT DISTINCT run_id, energy_type, reg_name, zb_name,
           2 * dense_rank() OVER (PARTITION BY run_id, energy_type ORDER BY reg_name) AS lines_before
    FROM shown
)
SELECT run_id, energy_type, lines_before + 2 AS line_no, col_no, zb_name AS label, heading, value
FROM blocks JOIN months USING (run_id, energy_type)
LEFT JOIN shown USING (run_id, energy_type, reg_name, zb_name, sj_code)
UNION ALL
SELECT run_id, energy_type, lines_before + 1, 0, '地区：' || reg_name, NULL, NULL FROM blocks
UNION ALL
SELECT run_id, energy_type, unnest([1, 2]), 0,
       unnest(['数据库：分省月度数据', '时间：' || time_label]), NULL, NULL
FROM $input WHERE sj_code IS NULL
