-- The totals with missing Januaries estimated.
-- uses: align_measures
SELECT reg_code, energy_type, sj_code, cum,
       CASE WHEN sj_code[5:] = '01' AND coalesce(abs(cum), 0) <= 1e-12
            THEN feb_cum * (1 / 1.85e0) ELSE cum END AS filled,
       CASE WHEN sj_code[5:] = '01' AND cum IS NULL
            THEN feb_cum * (1 / 1.85e0) ELSE cum END AS filled_keep_zero
FROM align_measures WHERE has_cum
