-- The region names that each run lists.
-- uses: run_arguments
SELECT run_id, generate_subscripts(names, 1)::INT AS reg_pos, unnest(names) AS reg_name
FROM run_arguments
