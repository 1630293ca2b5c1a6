-- The outcomes of each day's responses.
-- uses: decoded_responses
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS day, energy_type, count(*) AS responses,
       count(*) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason IN ('no_answer', 'http_error')) AS unreachable,
       count(*) FILTER (reason NOT IN ('no_answer', 'http_error')) AS malformed,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM decoded_responses GROUP BY ALL
