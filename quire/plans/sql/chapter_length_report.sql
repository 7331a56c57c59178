-- Result of the chapter_length_report job over the input tables (DuckDB dialect).
SELECT book, row_no, chapter_id, chapter_title, (CASE WHEN text IS NULL THEN NULL ELSE len(string_split_regex(text, '[ \t\n\v\f\r]+')) END)::INTEGER AS num_words
FROM chapter_texts
