-- Each code's newest label and the history of its wording.
-- uses: extract_labels
SELECT wdcode, code, last(name ORDER BY fetched_at, response_id) AS name,
       count(DISTINCT name) AS names, count(*) AS responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM extract_labels GROUP BY wdcode, code
