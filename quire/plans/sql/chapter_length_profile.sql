-- Result of the chapter_length_profile job over the input tables (DuckDB dialect).
SELECT book,
  (row_number() OVER (PARTITION BY book ORDER BY row_no))::INTEGER AS chapter,
  (CASE WHEN text IS NULL THEN NULL ELSE len(string_split_regex(text, '[ \t\n\v\f\r]+')) END)::INTEGER AS num_words,
  (SELECT avg((CASE WHEN text IS NULL THEN NULL ELSE len(string_split_regex(text, '[ \t\n\v\f\r]+')) END)::INTEGER) FROM chapter_texts) AS avg_chapter_length
FROM chapter_texts
