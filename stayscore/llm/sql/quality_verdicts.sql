WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), triples AS (
    SELECT *, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS triple
    FROM placed
    WINDOW reading AS (PARTITION BY row_no ORDER BY place)
), recurring AS (
    SELECT row_no, place, count(triple) OVER (PARTITION BY row_no, triple) > 1 AS recurs,
           count(*) OVER (PARTITION BY row_no, word) AS uses
    FROM triples
), repetition AS (
    SELECT row_no, count(*) FILTER (covered) AS repeat_words, max(uses) AS top_uses
    FROM (SELECT *, bool_or(recurs) OVER (PARTITION BY row_no ORDER BY place ROWS 2 PRECEDING) AS covered
          FROM recurring)
    GROUP BY row_no
), measured AS (
    SELECT *,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
           coalesce(repeat_words, 0) AS n_repeat_words,
           strlen(array_to_string(lines, '')) - strlen(array_to_string(list_distinct(lines), '')) AS dup_bytes,
           len(list_filter(words, lambda word: regexp_matches(word, '[^0-9[:punct:]]'))) AS real_words,
           len(regexp_extract_all(body, '[A-Z]')) AS capitals,
           len(regexp_extract_all(body, '[a-z]')) AS small_letters
    FROM texts LEFT JOIN repetition USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT (base_failed
            OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words
            OR 10 * n_symbols > n_words
            OR (10 * n_dup_lines > 3 * len(lines) AND 5 * dup_bytes > strlen(body))
            OR 5 * real_words < 4 * n_words
            OR (10 * capitals > 3 * word_chars AND capitals > small_letters)
            OR 10 * top_uses > 3 * n_words) AS kept
FROM measured
