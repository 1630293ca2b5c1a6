-- The data nodes with the labels of their own response.
-- uses: response_nodes, extract_labels
SELECT n.response_id, node_pos, reg_code, energy_type,
       zb_code, CASE WHEN z.code IS NULL THEN '' ELSE z.name END AS zb_name,
       sj_code, CASE WHEN s.code IS NULL THEN '' ELSE s.name END AS sj_name, value
FROM response_nodes n
LEFT JOIN extract_labels z ON z.response_id = n.response_id AND z.wdcode = 'zb' AND z.code = zb_code
LEFT JOIN extract_labels s ON s.response_id = n.response_id AND s.wdcode = 'sj' AND s.code = sj_code
