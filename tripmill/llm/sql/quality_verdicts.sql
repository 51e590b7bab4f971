WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split),
windows AS (
    SELECT row_id, start, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM placed
    WINDOW in_text AS (PARTITION BY row_id ORDER BY start)
),
repeats AS (
    SELECT row_id, count(DISTINCT start + step) AS covered
    FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY row_id, phrase) > 1), range(3) AS steps(step)
    GROUP BY row_id
),
measured AS MATERIALIZED (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 30 * len(lines) AS any_failed
    FROM split LEFT JOIN repeats USING (row_id)
),
hosts AS (
    SELECT source, count(*)::DOUBLE AS n, avg(any_failed::INT) AS rate
    FROM measured
    WHERE source IS NOT NULL
    GROUP BY source
),
overall AS (SELECT count(*) AS k, sum(n) AS total, sum(n * rate) / sum(n) AS mean FROM hosts),
prior AS (
    SELECT mean,
           sum(n * (rate - mean) ** 2) - mean * (1 - mean) * (k - 1) AS excess,
           mean * (1 - mean) * (sum(n * (1 - n / total)) - (k - 1)) AS room,
           greatest(IF(excess > 0 AND room > 0, least(room / excess - 1, total), total), 10) AS weight
    FROM hosts, overall
    GROUP BY mean, k, total
),
shrunk AS (SELECT source, rate, (n * rate + weight * mean) / (n + weight) AS host_failure_rate FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(rate <= 0.5 OR host_failure_rate <= 0.5, true) AS kept, host_failure_rate
FROM measured LEFT JOIN shrunk USING (source)
