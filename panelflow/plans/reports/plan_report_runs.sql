-- Each run's requests.
-- uses: run_arguments, run_energies, resolve_regions
SELECT run_id, energy_pos, reg_pos, energy_type, reg_name, reg_code,
       time_label, from_month, to_month, tag
FROM run_arguments JOIN run_energies USING (run_id) JOIN resolve_regions USING (run_id)
