-- The lines of good ratio files, and one row with the fault for each bad file.
WITH files AS (
    SELECT file_id, reg_code,
           [[CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
             FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
            FOR line IN regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''),
                                           '(?:"[^"]*"|[^"\r\n])+')] AS records
    FROM ratio_files
), lines AS (
    SELECT file_id, records[1] AS header, unnest(records[2:]) AS cells,
           generate_subscripts(records[2:], 1)::INT AS line_no
    FROM files
), bound AS (
    SELECT file_id, line_no,
           try_cast(regexp_extract(cells[list_position(header, 'year')],
                                   '^[\t-\r\x85\pZ]*([0-9]{1,4})[\t-\r\x85\pZ]*$', 1) AS INT) AS year,
           [CASE WHEN regexp_full_match(cell, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
                      AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
            FOR cell IN [cells[list_position(header, name || '_IME_ratio')]
                         FOR name IN ['wind', 'solar', 'coal', 'generation']]] AS ratios
    FROM lines
), judged AS (
    SELECT file_id, reg_code,
           CASE WHEN list_position(records[1], 'year') IS NULL THEN 'no_year_column'
                WHEN file_id IN (SELECT file_id FROM bound WHERE year IS NULL) THEN 'bad_year'
           END AS fault
    FROM files
)
SELECT j.file_id, coalesce(line_no, 0) AS line_no, reg_code, year, ratios[1] AS wind,
       ratios[2] AS solar, ratios[3] AS coal, ratios[4] AS generation, fault
FROM judged j LEFT JOIN bound b ON b.file_id = j.file_id AND j.fault IS NULL
WHERE fault IS NOT NULL OR line_no IS NOT NULL
