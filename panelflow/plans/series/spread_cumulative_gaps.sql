-- Estimates for the months without a reported value.
-- uses: shared_growth(align_measures)
SELECT * FROM shared_growth
