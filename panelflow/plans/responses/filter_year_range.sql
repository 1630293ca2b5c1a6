-- The data nodes within the years of their own request.
-- uses: response_nodes
WITH timed AS (
    SELECT *, trim(trim(regexp_replace(time_value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
                        '"'), '''') AS period,
           period SIMILAR TO '\d{4},-\d{4}' AS is_range
    FROM response_nodes
)
SELECT response_id, node_pos, reg_code, energy_type, zb_code, sj_code, value,
       CASE WHEN is_range THEN replace(period, ',', '') ELSE period END AS time_label
FROM timed
WHERE NOT is_range OR sj_code BETWEEN period[:4] || '01' AND period[7:] || '12'
