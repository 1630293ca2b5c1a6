-- The paths and JSON types inside accepted payloads.
-- uses: decoded_responses
WITH RECURSIVE walk AS (
    SELECT response_id, fetched_at, '$' AS path, payload::JSON AS value
    FROM decoded_responses WHERE reason IS NULL
    UNION ALL
    SELECT response_id, fetched_at, path || child.step, coalesce(child.value, 'null'::JSON)
    FROM (SELECT response_id, fetched_at, path, unnest(
              CASE json_type(value)
                  WHEN 'ARRAY' THEN [{'step': '[]', 'value': item} FOR item IN value::JSON[]]
                  WHEN 'OBJECT' THEN [{'step': '.' || member.key, 'value': member.value}
                                      FOR member IN map_entries(value::MAP(TEXT, JSON))]
              END) AS child
          FROM walk)
)
SELECT path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL')
                THEN lower(json_type(value))
            ELSE 'number' END AS json_type,
       count(*) AS occurrences, count(DISTINCT response_id) AS responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM walk WHERE path <> '$'
GROUP BY 1, 2
