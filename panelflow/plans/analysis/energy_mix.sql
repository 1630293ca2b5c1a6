-- The four energies of each region and month.
-- uses: usable_months
WITH mix AS (
    PIVOT (SELECT reg_code, sj_code, energy_type, gwh FROM usable_months
           WHERE energy_type IN ('generation', 'thermal', 'wind', 'solar'))
    ON energy_type IN ('generation', 'thermal', 'wind', 'solar') USING max(gwh)
)
SELECT *, (wind + solar) / generation AS wind_solar_share, thermal / generation AS thermal_share,
       coalesce(thermal, 0) + coalesce(wind, 0) + coalesce(solar, 0) - generation > 1e-6
           AS exceeds_total
FROM mix
