-- The reconciled series of each valid report, under each name that asks for it.
-- uses: reconciled(requested_cells), resolve_regions
WITH names AS (
    SELECT run_id, reg_code, reg_name, min(reg_pos) AS reg_pos, count(*) AS listings
    FROM resolve_regions GROUP BY ALL
)
SELECT r.*, run_id, reg_name, reg_pos, listings
FROM reconciled r JOIN names n ON n.run_id = r.version AND n.reg_code = r.reg_code
