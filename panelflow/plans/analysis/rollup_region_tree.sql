-- The leaves summed up to each ancestor.
-- uses: usable_months, ancestor_chains, region_ancestry
WITH links AS (
    SELECT reg_code, ancestor FROM ancestor_chains
    WHERE depth > 0 AND reg_code IN (SELECT reg_code FROM region_ancestry WHERE status <> 'cycle')
), leaf_links AS (
    SELECT *, count(*) OVER (PARTITION BY ancestor) AS leaves
    FROM links WHERE reg_code NOT IN (SELECT ancestor FROM links)
), sums AS (
    SELECT ancestor AS reg_code, energy_type, sj_code, leaves, count(*) AS reporting,
           sum(gwh) AS leaf_gwh
    FROM leaf_links JOIN usable_months USING (reg_code) GROUP BY 1, 2, 3, 4
)
SELECT s.*, gwh AS own_gwh, leaf_gwh / gwh AS coverage
FROM sums s LEFT JOIN usable_months USING (reg_code, energy_type, sj_code)
