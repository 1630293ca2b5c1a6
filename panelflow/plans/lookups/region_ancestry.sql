-- Where each code's chain of parents ends.
-- uses: ancestor_chains
WITH ends AS (
    SELECT *, CASE WHEN parent_code IS NULL THEN 'ok'
                   WHEN list_contains(seen, parent_code) THEN 'cycle'
                   ELSE 'orphan' END AS status
    FROM ancestor_chains
    QUALIFY depth = max(depth) OVER (PARTITION BY reg_code)
)
SELECT reg_code, status,
       CASE WHEN status <> 'cycle' THEN ancestor END AS top_code,
       CASE WHEN status <> 'cycle' THEN depth END AS depth
FROM ends
