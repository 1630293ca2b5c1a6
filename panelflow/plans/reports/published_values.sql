-- The values that each published file shows, with the text that names their month there.
-- uses: published_paths, zones(requested_series)
SELECT path, energy_type, reg_name, value,
       CASE WHEN kind = 'WIDE' THEN coalesce(min(nullif(sj_name, '')) OVER (PARTITION BY path, sj_code), sj_code)
            ELSE sj_code END AS heading
FROM published_paths JOIN zones USING (run_id, energy_type)
QUALIFY value IS NOT NULL AND (kind = 'CUR_GWh_LONG' OR 1 = row_number() OVER (
    PARTITION BY path, reg_name, sj_code ORDER BY value IS NULL, reg_pos))
