-- The series reconciled from the latest 13 months alone.
-- uses: reconciled(recent_cells)
WITH months AS (
    SELECT DISTINCT sj_code, dense_rank() OVER (ORDER BY sj_code DESC)::INT AS recency
    FROM recent_cells
)
SELECT reg_code, energy_type, sj_code, recency, value FROM reconciled JOIN months USING (sj_code)
