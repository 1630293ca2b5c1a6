-- The cells in force, whole and cut to two periods.
-- uses: all_cells, default_period_cells, recent_cells
SELECT * FROM all_cells
UNION ALL SELECT * FROM default_period_cells
UNION ALL SELECT * FROM recent_cells
