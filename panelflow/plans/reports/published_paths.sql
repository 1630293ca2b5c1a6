-- The file of each shared place.
-- uses: overwrite_published_reports
SELECT CASE WHEN length(outdir) <= 100 AND outdir SIMILAR TO '[\w-]+(/[\w-]+)*'
            THEN outdir ELSE '~' || sha256(outdir) END
       || '/MULTI_' || energy_type || '_'
       || CASE WHEN length(tag) <= 100 THEN tag ELSE '~' || sha256(tag) END
       || '_' || kind || '.csv' AS path,
       run_id, energy_type, kind
FROM overwrite_published_reports
