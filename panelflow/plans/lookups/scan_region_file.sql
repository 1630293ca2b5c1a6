-- The usable lines of the region file, and which of them the two lookups use.
WITH stripped AS (
    SELECT line_no,
           nullif(regexp_replace(COLUMNS(['reg_code', 'reg_name', 'parent_code']),
                                 '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
    FROM region_codes
)
SELECT line_no, reg_code, reg_name, parent_code,
       line_no = max(line_no) OVER (PARTITION BY reg_name) AS last_for_name,
       line_no = max(line_no) OVER (PARTITION BY reg_code) AS last_for_code
FROM stripped
WHERE reg_code IS NOT NULL AND reg_name IS NOT NULL
