-- Result of the long_words_in_order job over the input tables (DuckDB dialect).
WITH counts AS (
SELECT book, chapter_id, chapter_title, count(*)::BIGINT AS count
FROM (SELECT book, chapter_id, chapter_title, unnest(string_split_regex(text, '[ \t\n\v\f\r]+')) AS w FROM chapter_texts WHERE text IS NOT NULL)
WHERE length(w) > 13
GROUP BY book, chapter_id, chapter_title
),
trimmed AS (
  SELECT *, regexp_replace(chapter_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS t FROM counts
)
SELECT book, chapter_id, CAST(t AS DOUBLE) AS chapter_no, chapter_title, count
FROM trimmed
WHERE regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
ORDER BY book, chapter_no, chapter_id, chapter_title
