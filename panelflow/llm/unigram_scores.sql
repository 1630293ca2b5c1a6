-- Each document's log10 probability under smoothed word counts. A space stands for the end token.
WITH RECURSIVE checksums AS (
    -- CRC-32 of the id's digits, one bit per step.
    SELECT doc_id, 0 AS step, 4294967295::BIGINT AS state FROM documents
    UNION ALL
    SELECT doc_id, step + 1,
           xor(state >> 1, 3988292384 * (xor(state, ascii((doc_id::VARCHAR)[step // 8 + 1]) >> (step % 8)) & 1))
    FROM checksums WHERE step < 8 * length(doc_id::VARCHAR)
), tokens AS (
    SELECT doc_id, xor(state, 4294967295) % 5 = 1 AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN checksums USING (doc_id) WHERE step = 8 * length(doc_id::VARCHAR)
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
       sum(log10((coalesce(uses, 0) + 0.5e0) / (train_tokens + 0.5e0 * (distinct_tokens + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
