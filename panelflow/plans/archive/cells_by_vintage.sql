-- The cells in force at the end of each year of fetching.
-- uses: readings
WITH vintages AS (
    SELECT DISTINCT year(make_timestamp(epoch_us(fetched_at)))::INT AS version FROM observations
)
SELECT * FROM readings JOIN vintages ON year(make_timestamp(epoch_us(fetched_at))) <= version
QUALIFY row_number() OVER (PARTITION BY version, reg_code, energy_type, zb_code, sj_code
                           ORDER BY fetched_at DESC, fetch_id DESC) = 1
