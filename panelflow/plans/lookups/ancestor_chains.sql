-- Each listed code with itself and every listed ancestor, up to the first repeat.
-- uses: listed_regions
WITH RECURSIVE chain AS (
    SELECT reg_code, reg_code AS ancestor, parent_code, 0 AS depth, [reg_code] AS seen
    FROM listed_regions
    UNION ALL
    SELECT c.reg_code, r.reg_code, r.parent_code, c.depth + 1, list_append(c.seen, r.reg_code)
    FROM chain c JOIN listed_regions r ON r.reg_code = c.parent_code
    WHERE NOT list_contains(c.seen, r.reg_code)
)
SELECT * FROM chain
