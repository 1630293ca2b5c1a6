-- Each stretch of equal readings of a cell.
-- uses: readings
WITH marked AS (
    SELECT *, row_number() OVER cell = 1 OR value IS DISTINCT FROM lag(value) OVER cell AS starts
    FROM readings
    WINDOW cell AS (PARTITION BY reg_code, energy_type, zb_code, sj_code ORDER BY fetched_at, fetch_id)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY reg_code, energy_type, zb_code, sj_code
                                     ORDER BY fetched_at, fetch_id)::INT AS version_no
    FROM marked
)
SELECT reg_code, energy_type, zb_code, sj_code, version_no, max(value) AS value,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY reg_code, energy_type, zb_code, sj_code
                                   ORDER BY version_no) AS valid_to,
       count(*) AS readings
FROM numbered
GROUP BY reg_code, energy_type, zb_code, sj_code, version_no
