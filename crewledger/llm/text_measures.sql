-- The measures of document_quality, which don't depend on the line rules.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM texts
), windows AS (
    SELECT doc_id, start,
           word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS words
    FROM places
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY start)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest([start, start + 1, start + 2]) AS place
          FROM (FROM windows QUALIFY count(words) OVER (PARTITION BY doc_id, words) > 1))
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
