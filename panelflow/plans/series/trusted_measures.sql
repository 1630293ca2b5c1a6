-- The two measures of each month, without the reported values that are not positive or are outliers.
-- uses: align_measures, corrected_series, outlier_months
SELECT * EXCLUDE (method, usable) REPLACE (CASE WHEN usable THEN cur END AS cur)
FROM align_measures LEFT JOIN (
    SELECT * FROM corrected_series ANTI JOIN outlier_months USING (reg_code, energy_type, sj_code)
    WHERE usable AND method = 'reported'
) USING (reg_code, energy_type, sj_code)
