-- Result of the mean_chapter_length job over the input tables (DuckDB dialect).
SELECT avg((CASE WHEN text IS NULL THEN NULL ELSE len(string_split_regex(text, '[ \t\n\v\f\r]+')) END)::INTEGER) AS avg_chapter_length
FROM chapter_texts
