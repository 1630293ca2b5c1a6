-- The data nodes of accepted responses, with their coordinates and value.
-- uses: decoded_responses
WITH nodes AS (
    SELECT response_id, run_id, fetched_at, reg_code, energy_type, time_value,
           unnest(json_extract(payload, '$.datanodes[*]')) AS node,
           generate_subscripts(json_extract(payload, '$.datanodes[*]'), 1)::INT - 1 AS node_pos
    FROM decoded_responses WHERE reason IS NULL
), fields AS (
    SELECT * EXCLUDE (node), json_extract(node, '$.wds[*]') AS wds, node ->> '$.data.data' AS cell
    FROM nodes
)
SELECT * EXCLUDE (wds, cell),
       ([w ->> 'valuecode' FOR w IN wds IF (w ->> 'wdcode') = 'zb'])[-1] AS zb_code,
       ([w ->> 'valuecode' FOR w IN wds IF (w ->> 'wdcode') = 'sj'])[-1] AS sj_code,
       ([w ->> 'valuecode' FOR w IN wds IF (w ->> 'wdcode') = 'reg'])[-1] AS claimed_region,
       CASE WHEN regexp_full_match(cell, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
                 AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS value
FROM fields
