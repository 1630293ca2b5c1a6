-- The ranges of years in which each listed series lacks a usable month.
-- uses: usable_months, series_coverage
WITH due AS (
    SELECT reg_code, energy_type,
           unnest(generate_series(
               coalesce(first_month[:4]::INT * 12 + first_month[5:]::INT - 1,
                        (SELECT min(month_no) FROM usable_months)),
               (SELECT max(month_no) FROM usable_months))) AS month_no
    FROM series_coverage
), years AS (
    SELECT reg_code, energy_type, month_no // 12 AS year, count(*) AS lacking
    FROM due ANTI JOIN usable_months USING (reg_code, energy_type, month_no)
    GROUP BY ALL
), stretches AS (
    SELECT *, year - row_number() OVER (PARTITION BY reg_code, energy_type ORDER BY year) AS stretch
    FROM years
)
SELECT reg_code, energy_type, printf('%04d,-%04d', min(year), max(year)) AS time_value,
       sum(lacking)::BIGINT AS months_lacking
FROM stretches GROUP BY reg_code, energy_type, stretch
