-- The extent and staleness of each listed region and energy.
-- uses: usable_months, listed_regions
WITH expected AS (
    SELECT reg_code, reg_name,
           unnest((SELECT list(energy_type) FROM energy_catalog)) AS energy_type
    FROM listed_regions
), fetches AS (
    SELECT reg_code, energy_type, max(fetched_at) AS last_fetched_at FROM observations GROUP BY ALL
)
SELECT reg_code, energy_type, reg_name, count(gwh)::INT AS months,
       min(sj_code) AS first_month, max(sj_code) AS last_month,
       (SELECT max(month_no) FROM usable_months) - max(month_no) AS months_behind, last_fetched_at
FROM expected
LEFT JOIN usable_months USING (reg_code, energy_type)
LEFT JOIN fetches USING (reg_code, energy_type)
GROUP BY reg_code, energy_type, reg_name, last_fetched_at
