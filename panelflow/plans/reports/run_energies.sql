-- The energies that each run lists.
-- uses: run_arguments
SELECT run_id, generate_subscripts(energies, 1)::INT AS energy_pos, unnest(energies) AS energy_type
FROM run_arguments
