-- The accepted responses with nodes that were not asked for.
-- uses: response_nodes
WITH nodes AS (
    SELECT *, coalesce(sj_code SIMILAR TO '\d{4}(0[1-9]|1[0-2])', false) AS is_month,
           trim(trim(regexp_replace(time_value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
                     '"'), '''') AS period
    FROM response_nodes LEFT JOIN energy_catalog USING (energy_type)
)
SELECT response_id, count(*)::INT AS nodes,
       count(*) FILTER (claimed_region <> reg_code)::INT AS other_region,
       count(*) FILTER (starts_with(zb_code, base) IS NOT TRUE)::INT AS other_indicator,
       count(*) FILTER (NOT is_month)::INT AS bad_month,
       count(*) FILTER (is_month AND period SIMILAR TO '\d{4},-\d{4}'
                        AND sj_code[:4] NOT BETWEEN period[:4] AND period[7:])::INT AS out_of_range
FROM nodes
GROUP BY response_id
HAVING other_region + other_indicator + bad_month + out_of_range > 0
