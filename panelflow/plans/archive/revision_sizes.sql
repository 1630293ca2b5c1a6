-- How far the cells that were read more than once have moved.
-- uses: revision_factors
SELECT energy_type, sj_code, count(*) AS cells,
       count(*) FILTER (last_value > first_value) AS revised_up,
       count(*) FILTER (last_value < first_value) AS revised_down,
       avg(factor) AS mean_factor, median(factor) AS median_factor, max(factor) AS max_factor
FROM revision_factors WHERE readings > 1
GROUP BY ALL
