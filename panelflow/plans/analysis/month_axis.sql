-- Each energy's months in both orders, with their labels.
-- uses: monthly_series
SELECT energy_type, sj_code, coalesce(sj_name, '') AS label, count(*) AS regions,
       dense_rank() OVER (PARTITION BY energy_type ORDER BY sj_code)::INT AS oldest_first,
       dense_rank() OVER (PARTITION BY energy_type ORDER BY sj_code DESC)::INT AS newest_first
FROM monthly_series GROUP BY 1, 2, 3
