-- The monthly figures that have moved more than five percent.
-- uses: revision_factors
SELECT * EXCLUDE (readings) FROM revision_factors WHERE abs(factor - 1) > 0.05 + 1e-9
