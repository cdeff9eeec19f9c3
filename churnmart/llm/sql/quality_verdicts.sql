WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT
        doc_id,
        unnest(range(1, len(words) - 6)) AS first_word,
        unnest(list_transform(range(1, len(words) - 6), lambda n: array_to_string(words[n:n + 7], ' '))) AS run
    FROM split
), repeats AS (
    SELECT doc_id, count(DISTINCT word_no) AS covered
    FROM (
        SELECT doc_id, unnest(range(first_word, first_word + 8)) AS word_no
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT (
        base_failed
        OR n_symbols / length(body) > 0.04
        OR length(regexp_replace(body, '[^\p{Lu}]', '', 'g')) / length(body) > 0.3
        OR length(regexp_replace(body, '[^!]', '', 'g')) / length(body) > 0.08
        OR length(regexp_replace(body, '[^\p{L}\p{M}]', '', 'g')) / length(body) < 0.4
        OR word_chars / n_words NOT BETWEEN 2 AND 20
        OR n_dup_lines / len(lines) > 0.6
        OR len(list_filter(range(1, len(words)), lambda n: words[n] = words[n + 1])) / n_words > 0.5
    ) AS kept
FROM split LEFT JOIN repeats USING (doc_id)
