-- The error of each February weight on the reported Januaries.
-- uses: align_measures
WITH trials AS (
    SELECT *, unnest(range(70, 111, 5))::INT AS weight_pct
    FROM align_measures WHERE sj_code[5:] = '01' AND cur > 1e-6 AND feb_cum > cur
), estimates AS (
    SELECT *, feb_cum / (1 + weight_pct / 100) AS estimate FROM trials
)
SELECT energy_type, weight_pct, count(*) AS cases, avg(abs(estimate / cur - 1)) AS mean_error,
       median(abs(estimate / cur - 1)) AS median_error, sum(estimate) / sum(cur) AS bias_factor
FROM estimates GROUP BY ALL
