-- The cells in force before the latest month of fetching, and now.
-- uses: readings
WITH versions AS (SELECT *, unnest(['before', 'after']) AS version FROM readings)
SELECT * FROM versions
WHERE version = 'after' OR make_timestamp(epoch_us(fetched_at)) < (
    SELECT date_trunc('month', make_timestamp(epoch_us(max(fetched_at)))) FROM observations)
QUALIFY row_number() OVER (PARTITION BY version, reg_code, energy_type, zb_code, sj_code
                           ORDER BY fetched_at DESC, fetch_id DESC) = 1
