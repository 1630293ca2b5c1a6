-- The calendar months between consecutive usable ones.
-- uses: usable_months, corrected_series
WITH steps AS (
    SELECT reg_code, energy_type, month_no AS gap,
           range(month_no + 1, lead(month_no) OVER (PARTITION BY reg_code, energy_type
                                                    ORDER BY month_no)) AS skipped
    FROM usable_months
), calendar AS (
    SELECT reg_code, energy_type, gap,
           unnest([printf('%04d%02d', n // 12, n % 12 + 1) FOR n IN skipped]) AS sj_code
    FROM steps
)
SELECT reg_code, energy_type, min(sj_code) AS from_month, max(sj_code) AS to_month,
       count(*)::INT AS months, count(*) FILTER (method IS NULL)::INT AS absent,
       count(*) FILTER (method IS NOT NULL AND gwh IS NULL)::INT AS nulls,
       count(gwh)::INT AS not_positive
FROM calendar LEFT JOIN corrected_series USING (reg_code, energy_type, sj_code)
GROUP BY reg_code, energy_type, gap
