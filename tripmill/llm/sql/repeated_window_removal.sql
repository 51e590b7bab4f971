-- For tables in which doc_id is a key.
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING)
              AS phrase
    FROM placed
),
judged AS (
    SELECT *, start + 19 <= n_words AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, start) > 1 AS is_copy
    FROM windows
),
marked AS (
    SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY start ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY start) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
