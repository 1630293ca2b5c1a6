-- The last name that each accepted response gives to each dimension and code.
-- uses: decoded_responses
WITH dimensions AS (
    SELECT response_id, fetched_at, unnest(json_extract(payload, '$.wdnodes[*]')) AS dimension,
           generate_subscripts(json_extract(payload, '$.wdnodes[*]'), 1) AS dimension_pos
    FROM decoded_responses WHERE reason IS NULL
), entries AS (
    SELECT response_id, fetched_at, dimension_pos, dimension ->> 'wdcode' AS wdcode,
           unnest(json_extract(dimension, '$.nodes[*]')) AS entry,
           generate_subscripts(json_extract(dimension, '$.nodes[*]'), 1) AS entry_pos
    FROM dimensions
)
SELECT response_id, fetched_at, wdcode, entry ->> 'code' AS code, entry ->> 'name' AS name
FROM entries
WHERE wdcode <> '' AND code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY response_id, wdcode, code
                           ORDER BY dimension_pos DESC, entry_pos DESC) = 1
