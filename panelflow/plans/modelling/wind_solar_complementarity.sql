-- How the monthly shares of wind and solar output move together.
-- uses: complete_years
SELECT reg_code, (count(*) // 12)::INT AS years,
       CASE WHEN max(w.share) - min(w.share) >= 1e-12 AND max(s.share) - min(s.share) >= 1e-12
            THEN corr(w.share, s.share) END AS correlation,
       min(w.share) AS lowest_wind_share, min(s.share) AS lowest_solar_share,
       min((w.gwh + s.gwh) / (w.year_gwh + s.year_gwh)) AS lowest_joint_share
FROM complete_years w JOIN complete_years s USING (reg_code, sj_code)
WHERE w.energy_type = 'wind' AND s.energy_type = 'solar'
GROUP BY reg_code
