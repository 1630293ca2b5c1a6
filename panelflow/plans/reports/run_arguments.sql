-- Each run's arguments with defaults applied, lists split and the period bound.
WITH stripped AS (
    SELECT *,
           [[regexp_replace(item, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FOR item IN items]
            FOR items IN [string_split(coalesce(reg_names, ''), ','),
                          string_split(coalesce(energies, 'generation,thermal,wind,solar'), ','),
                          [coalesce(time_value, '2011,-2023'), start_month, end_month]]] AS typed
    FROM report_runs
), timed AS (
    SELECT *, trim(trim(typed[3][1], '"'), '''') AS period,
           period SIMILAR TO '\d{4},-\d{4}' AS is_range,
           coalesce(nullif(typed[3][2], ''), CASE WHEN is_range THEN period[:4] || '01' END) AS low,
           coalesce(nullif(typed[3][3], ''), CASE WHEN is_range THEN period[7:] || '12' END) AS high
    FROM stripped
)
SELECT run_id, submitted_at, coalesce(layout, 'wide') AS layout, save_long,
       coalesce(outdir, 'outputs') AS outdir,
       [item FOR item IN typed[1] IF item <> ''] AS names,
       [item FOR item IN typed[2] IF item <> ''] AS energies,
       CASE WHEN is_range THEN replace(period, ',', '') ELSE period END AS time_label,
       CASE WHEN high IS NOT NULL THEN low END AS from_month,
       CASE WHEN low IS NOT NULL THEN high END AS to_month,
       trim(regexp_replace(time_label, '[^0-9A-Za-z]+', '_', 'g'), '_') AS tag
FROM timed
