-- The encoding and size of each accepted response.
-- uses: decoded_responses
SELECT response_id, body_wrapped, returndata_wrapped,
       len(json_extract(payload, '$.datanodes[*]'))::INT AS nodes,
       len(json_extract(payload, '$.wdnodes[*]'))::INT AS dimensions,
       len(json_extract(payload, '$.wdnodes[*].nodes[*]'))::INT AS labels
FROM decoded_responses WHERE reason IS NULL
