-- The observation table after all responses have arrived.
-- uses: responses_to_long, decoded_responses
SELECT response_id, node_pos, fetched_at, n.reg_code, n.energy_type,
       zb_code, zb_name, sj_code, sj_name, value
FROM responses_to_long n JOIN decoded_responses USING (response_id)
