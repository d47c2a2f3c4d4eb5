WITH docs AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc_id, source, coalesce(text, '') AS text FROM documents)
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           trim(regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), '[0-9]+', '0', 'g'), ' ') AS form
    FROM (SELECT doc_id, source, md5(text) AS page, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE line_words > 0
), counted_lines AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, form)
                  > CASE WHEN line_words >= 4 THEN 5
                         ELSE greatest(5, 0.01 * count(DISTINCT page) OVER (PARTITION BY source)) END AS frequent
    FROM lines
), long_docs AS (
    SELECT doc_id, 2 * coalesce(sum(line_words) FILTER (frequent), 0) > sum(line_words) AS is_copy
    FROM counted_lines GROUP BY doc_id HAVING sum(line_words) >= 50
), originals AS (
    SELECT source AS own_source, form AS own_form, arg_min(page, doc_id) FILTER (is_copy) AS own_page
    FROM counted_lines JOIN long_docs USING (doc_id)
    WHERE frequent
    GROUP BY source, form
    HAVING count(DISTINCT page) FILTER (is_copy) > greatest(1, count(DISTINCT page) / 2)
), line_totals AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeated, count(*) FILTER (frequent AND own_page IS NULL) AS removed,
           sum(line_words) FILTER (frequent AND own_page IS NULL) AS removed_words
    FROM counted_lines LEFT JOIN originals ON source IS NOT DISTINCT FROM own_source AND form = own_form AND page = own_page
    GROUP BY doc_id
), repeated_windows AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
                 unnest([words[place:place + 2] FOR place IN range(1, len(words) - 1)]) AS three_words
          FROM docs)
    QUALIFY count(*) OVER (PARTITION BY doc_id, three_words) > 1
), repeat_totals AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered FROM repeated_windows, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(repeated, 0) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND n_words - coalesce(removed_words, 0) >= greatest(20, 0.3 * n_words) AS kept,
       coalesce(removed, 0) AS n_removed_lines, (n_words - coalesce(removed_words, 0))::BIGINT AS n_words_left
FROM docs LEFT JOIN line_totals USING (doc_id) LEFT JOIN repeat_totals USING (doc_id)
