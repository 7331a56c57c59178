-- Result of the sentence_stats job over the input tables (DuckDB dialect).
SELECT book, row_no, chapter_id, chapter_title,
  (CASE WHEN text IS NULL THEN NULL ELSE len(string_split_regex(text, '[ \t\n\v\f\r]+')) END)::INTEGER AS word_count,
  (length(text) - length(regexp_replace(text, '[.!?]', '', 'g')) + 1)::INTEGER AS sentence_count,
  (CASE WHEN text IS NULL THEN NULL ELSE len(string_split_regex(text, '[ \t\n\v\f\r]+')) END)::INTEGER / (length(text) - length(regexp_replace(text, '[.!?]', '', 'g')) + 1) AS avg_sentence_length
FROM chapter_texts
