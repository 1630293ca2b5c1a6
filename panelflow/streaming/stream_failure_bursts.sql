-- The stretches of failures that are at most 30 minutes apart.
-- uses: decoded_responses
WITH marked AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (
                  PARTITION BY energy_type ORDER BY fetched_at) > 1800000000 AS starts
    FROM decoded_responses WHERE reason IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY energy_type ORDER BY fetched_at) AS burst
    FROM marked
)
SELECT energy_type, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(*) AS failures, count(DISTINCT reg_code) AS regions
FROM numbered GROUP BY energy_type, burst
