-- Result of the long_word_counts job over the input tables (DuckDB dialect).
SELECT book, chapter_id, chapter_title, count(*)::BIGINT AS count
FROM (SELECT book, chapter_id, chapter_title, unnest(string_split_regex(text, '[ \t\n\v\f\r]+')) AS w FROM chapter_texts WHERE text IS NOT NULL)
WHERE length(w) > 13
GROUP BY book, chapter_id, chapter_title
