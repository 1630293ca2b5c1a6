-- The series reconciled from the store, under each name that asks for them.
-- uses: reconciled(store_cells), resolve_regions
SELECT r.*, run_id, reg_name
FROM reconciled r JOIN (SELECT DISTINCT run_id, reg_code, reg_name FROM resolve_regions) n
    ON n.run_id = r.version AND n.reg_code = r.reg_code
