-- Every month between a series' first and last settled ones.
-- uses: shared_growth(trusted_measures), corrected_series
WITH settled AS (
    SELECT *, sj_code[:4]::INT * 12 + sj_code[5:]::INT - 1 AS month_no FROM (
        SELECT reg_code, energy_type, sj_code, gwh, 'reported' AS origin FROM trusted_measures WHERE gwh > 0
        UNION ALL
        SELECT reg_code, energy_type, sj_code, value * 100, 'from_total' FROM shared_growth
    )
), stretches AS (
    SELECT *, coalesce(lead(month_no) OVER later - month_no, 1) AS steps, lead(gwh, 1, gwh) OVER later AS next_gwh
    FROM settled WINDOW later AS (PARTITION BY reg_code, energy_type ORDER BY month_no)
), filled AS (
    SELECT reg_code, energy_type, printf('%04d%02d', (month_no + step) // 12, (month_no + step) % 12 + 1) AS sj_code,
           gwh + (next_gwh - gwh) * step / steps AS gwh, if(step = 0, origin, 'interpolated') AS origin
    FROM (SELECT *, unnest(range(steps)) AS step FROM stretches)
)
SELECT f.*, c.gwh AS original_gwh FROM filled f LEFT JOIN corrected_series c USING (reg_code, energy_type, sj_code)
