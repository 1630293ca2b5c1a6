-- The typical share of each calendar month.
-- uses: complete_years
SELECT reg_code, energy_type, month, count(*)::INT AS years, median(share) AS typical_share,
       min(share) AS min_share, max(share) AS max_share
FROM complete_years GROUP BY ALL HAVING count(*) >= 3
