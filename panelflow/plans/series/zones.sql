-- Named series, with the east and west zones of the split region added.
-- uses: east_ratios
WITH split AS (
    SELECT n.*, value * coalesce(ratio, 1) AS east
    FROM $input n LEFT JOIN east_ratios USING (energy_type, year)
    WHERE reg_code = '150000'
)
SELECT *, 'whole' AS zone FROM $input
UNION ALL
SELECT * EXCLUDE (east) REPLACE (reg_name || ' 蒙东' AS reg_name, east AS value), 'east' FROM split
UNION ALL
SELECT * EXCLUDE (east) REPLACE (reg_name || ' 蒙西' AS reg_name, value - east AS value), 'west'
FROM split
