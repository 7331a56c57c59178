-- Result of the attach_labels job over the input tables (DuckDB dialect).
WITH features AS (
SELECT book, row_no, chapter_id, chapter_title,
  (CASE WHEN text IS NULL THEN NULL ELSE len(list_filter(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'), lambda x: x = 'Maren')) END)::INTEGER AS maren,
  (CASE WHEN text IS NULL THEN NULL ELSE len(list_filter(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'), lambda x: x = 'Tobin')) END)::INTEGER AS tobin,
  (CASE WHEN text IS NULL THEN NULL ELSE len(list_filter(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'), lambda x: x = 'Ysolt')) END)::INTEGER AS ysolt,
  (CASE WHEN text IS NULL THEN NULL ELSE len(list_filter(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'), lambda x: x = 'Corvane')) END)::INTEGER AS corvane,
  (CASE WHEN text IS NULL THEN NULL ELSE len(list_filter(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'), lambda x: x = 'Skarn')) END)::INTEGER AS skarn,
  (CASE WHEN text IS NULL THEN NULL ELSE len(list_filter(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'), lambda x: x = 'Hadrek')) END)::INTEGER AS hadrek,
  (CASE WHEN text IS NULL THEN NULL ELSE len(string_split_regex(text, '[ \t\n\v\f\r]+')) END)::INTEGER AS word_count,
  (length(text) - length(regexp_replace(text, '[.!?]', '', 'g')) + 1)::INTEGER AS sentence_count,
  (CASE WHEN text IS NULL THEN NULL ELSE len(string_split_regex(text, '[ \t\n\v\f\r]+')) END)::INTEGER / (length(text) - length(regexp_replace(text, '[.!?]', '', 'g')) + 1) AS avg_sentence_length,
  NULL::INTEGER AS importance
FROM chapter_texts
),
agreed AS (
  SELECT book, chapter_id, min(importance) AS importance
  FROM chapter_labels
  WHERE importance IS NOT NULL
  GROUP BY book, chapter_id
  HAVING min(importance) = max(importance)
)
SELECT f.book, f.row_no, f.chapter_id, f.chapter_title, f.maren, f.tobin, f.ysolt, f.corvane, f.skarn, f.hadrek,
  f.word_count, f.sentence_count, f.avg_sentence_length, a.importance
FROM features f JOIN agreed a ON f.book = a.book AND f.chapter_id = a.chapter_id
