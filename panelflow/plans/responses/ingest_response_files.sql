-- What loading all responses leaves for each energy and region.
-- uses: decoded_responses, response_nodes
WITH sizes AS (
    SELECT response_id, count(*) AS nodes, count(value) AS numbers,
           min(sj_code) FILTER (sj_code SIMILAR TO '\d{4}(0[1-9]|1[0-2])') AS first_month,
           max(sj_code) FILTER (sj_code SIMILAR TO '\d{4}(0[1-9]|1[0-2])') AS last_month
    FROM response_nodes GROUP BY response_id
)
SELECT energy_type, reg_code, count(*) - count(reason) AS accepted, count(reason) AS rejected,
       count(*) FILTER (reason IS NULL AND s.nodes IS NULL) AS empty,
       coalesce(sum(s.nodes), 0)::BIGINT AS nodes, coalesce(sum(numbers), 0)::BIGINT AS numbers,
       min(first_month) AS first_month, max(last_month) AS last_month
FROM decoded_responses LEFT JOIN sizes s USING (response_id)
GROUP BY energy_type, reg_code
