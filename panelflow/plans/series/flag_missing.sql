-- Which measures are absent, null or zero.
-- uses: align_measures
SELECT reg_code, energy_type, sj_code, cur, cum,
       coalesce(abs(cur), 0) <= 1e-12 AS cur_missing, coalesce(abs(cum), 0) <= 1e-12 AS cum_missing
FROM align_measures
