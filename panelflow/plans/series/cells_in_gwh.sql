-- All cells in force, converted from source units.
-- uses: all_cells
SELECT * REPLACE (value * 100 AS value) FROM all_cells
