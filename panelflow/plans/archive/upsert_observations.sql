-- The archive's latest cells after merging those of the responses.
-- uses: latest_observations, response_nodes
WITH fetched AS (
    SELECT * FROM response_nodes
    WHERE zb_code IS NOT NULL AND sj_code SIMILAR TO '\d{4}(0[1-9]|1[0-2])'
    QUALIFY row_number() OVER (PARTITION BY reg_code, energy_type, zb_code, sj_code
                               ORDER BY fetched_at DESC, response_id DESC, value IS NULL, node_pos) = 1
), paired AS (
    SELECT reg_code, energy_type, zb_code, sj_code, f.value AS new_value, l.value AS old_value,
           greatest(f.fetched_at, l.fetched_at) AS newest_at,
           CASE WHEN l.fetched_at IS NULL THEN 'inserted' WHEN f.fetched_at IS NULL THEN 'kept'
                WHEN f.fetched_at >= l.fetched_at THEN 'updated' ELSE 'stale' END AS action
    FROM fetched f FULL JOIN latest_observations l USING (reg_code, energy_type, zb_code, sj_code)
)
SELECT reg_code, energy_type, zb_code, sj_code,
       CASE WHEN action IN ('inserted', 'updated') THEN new_value ELSE old_value END AS value,
       newest_at AS fetched_at, action
FROM paired
