-- The measure, number and state of each archive row.
-- uses: typed_observations
SELECT fetch_id, node_pos, measure, value,
       CASE WHEN raw_value IS NULL THEN 'null' WHEN value IS NULL THEN 'not_numeric'
            WHEN abs(value) <= 1e-12 THEN 'zero' ELSE 'number' END AS state
FROM typed_observations
