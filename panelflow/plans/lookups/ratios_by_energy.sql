-- The ratios in each region's newest good file.
-- uses: scan_ratio_files
WITH newest AS (
    SELECT file_id FROM ratio_files
    WHERE file_id NOT IN (SELECT file_id FROM scan_ratio_files WHERE fault IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY reg_code ORDER BY uploaded_at DESC, file_id DESC) = 1
), years AS (
    SELECT * FROM scan_ratio_files JOIN newest USING (file_id)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, year)
)
SELECT reg_code, unnest(['generation', 'wind', 'solar', 'coal', 'thermal']) AS energy_type, year,
       unnest([generation, wind, solar, coal, coal]) AS ratio, file_id
FROM years
