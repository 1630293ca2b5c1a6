-- The coordinates and value of each data node.
-- uses: response_nodes
SELECT response_id, node_pos, reg_code, energy_type, zb_code, sj_code, value FROM response_nodes
