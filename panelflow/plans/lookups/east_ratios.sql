-- The split region's ratio for each energy and year, from the year's last line.
WITH last_lines AS (
    SELECT * FROM split_ratios QUALIFY line_no = max(line_no) OVER (PARTITION BY ratio_year)
), cells AS (
    SELECT ratio_year AS year,
           unnest(['wind', 'solar', 'thermal', 'coal', 'generation']) AS energy_type,
           unnest([wind_ime_ratio, solar_ime_ratio, coal_ime_ratio, coal_ime_ratio,
                   generation_ime_ratio]) AS cell
    FROM last_lines
)
SELECT energy_type, year,
       CASE WHEN regexp_full_match(cell, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
                 AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS ratio
FROM cells
