-- The cells that one fetch reports more than once.
-- uses: typed_observations
SELECT fetch_id, fetched_at, reg_code, energy_type, zb_code, sj_code, count(*)::INT AS nodes,
       count(DISTINCT value)::INT AS distinct_values,
       first(value ORDER BY value IS NULL, node_pos) AS kept_value,
       min(value) AS min_value, max(value) AS max_value
FROM typed_observations WHERE is_cell
GROUP BY ALL HAVING count(*) > 1
