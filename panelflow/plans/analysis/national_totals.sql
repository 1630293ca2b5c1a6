-- Monthly sums over the top-level regions.
-- uses: usable_months, listed_regions
WITH top_level AS (SELECT reg_code FROM listed_regions WHERE parent_code IS NULL)
SELECT energy_type, sj_code, sum(u.gwh) AS gwh, count(*) AS regions,
       (SELECT count(*) FROM top_level) - count(*) AS regions_missing,
       max(u.gwh) / sum(u.gwh) AS largest_share
FROM usable_months u JOIN top_level USING (reg_code)
GROUP BY energy_type, sj_code
