-- The series with at least a hundredth of all archive rows.
SELECT reg_code, energy_type, count(*) AS row_estimate,
       (SELECT count(*) FROM observations) AS total_rows
FROM observations
GROUP BY reg_code, energy_type
HAVING count(*) * 100 >= (SELECT count(*) FROM observations)
