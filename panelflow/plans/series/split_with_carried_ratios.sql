-- The usable months of regions with ratio files, split by the latest valid ratio.
-- uses: usable_months, ratios_by_energy
SELECT u.reg_code, u.energy_type, sj_code, r.year AS ratio_year, ratio,
       gwh * ratio AS east_gwh, gwh - east_gwh AS west_gwh
FROM usable_months u
ASOF LEFT JOIN (SELECT * FROM ratios_by_energy WHERE ratio BETWEEN 0 AND 1) r
    ON r.reg_code = u.reg_code AND r.energy_type = u.energy_type AND u.year >= r.year
WHERE u.reg_code IN (SELECT reg_code FROM ratios_by_energy)
