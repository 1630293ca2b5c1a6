-- The conversations that begin no longer one, in ChatML, for logs without tied turn numbers.
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), logged AS (
    SELECT conv_id, list({'role': role, 'text': text} ORDER BY turn NULLS LAST) AS turns FROM turns GROUP BY conv_id
), beginnings AS (
    SELECT turns[1:length] AS turns FROM (SELECT turns, unnest(range(1, len(turns))) AS length FROM logged)
)
SELECT min(conv_id) AS conv_id, len(turns) AS n_turns, count(*) AS n_copies,
       array_to_string(list_transform(
           turns, lambda turn: '<|im_start|>' || turn.role || chr(10) || turn.text || '<|im_end|>' || chr(10)
       ), '') AS text
FROM logged ANTI JOIN beginnings USING (turns)
GROUP BY turns
