-- How many published values each method gave.
-- uses: reconciled(all_cells)
SELECT energy_type, year, method, count(*) AS months, count(DISTINCT reg_code) AS regions,
       count(*) FILTER (value < 0) AS negative
FROM reconciled GROUP BY ALL
