-- Result of the book_length_summary job over the input tables (DuckDB dialect).
SELECT book,
  count(*)::BIGINT AS chapters,
  coalesce(sum((CASE WHEN text IS NULL THEN NULL ELSE len(string_split_regex(text, '[ \t\n\v\f\r]+')) END)::INTEGER), 0)::BIGINT AS words,
  avg((CASE WHEN text IS NULL THEN NULL ELSE len(string_split_regex(text, '[ \t\n\v\f\r]+')) END)::INTEGER) AS avg_chapter_length,
  max((CASE WHEN text IS NULL THEN NULL ELSE len(string_split_regex(text, '[ \t\n\v\f\r]+')) END)::INTEGER) AS longest
FROM chapter_texts
GROUP BY book
