-- Result of the term_counts job over the input tables (DuckDB dialect).
SELECT book, row_no, chapter_id, chapter_title,
  (CASE WHEN text IS NULL THEN NULL ELSE len(list_filter(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'), lambda x: x = 'Maren')) END)::INTEGER AS maren,
  (CASE WHEN text IS NULL THEN NULL ELSE len(list_filter(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'), lambda x: x = 'Tobin')) END)::INTEGER AS tobin,
  (CASE WHEN text IS NULL THEN NULL ELSE len(list_filter(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'), lambda x: x = 'Ysolt')) END)::INTEGER AS ysolt,
  (CASE WHEN text IS NULL THEN NULL ELSE len(list_filter(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'), lambda x: x = 'Corvane')) END)::INTEGER AS corvane,
  (CASE WHEN text IS NULL THEN NULL ELSE len(list_filter(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'), lambda x: x = 'Skarn')) END)::INTEGER AS skarn,
  (CASE WHEN text IS NULL THEN NULL ELSE len(list_filter(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'), lambda x: x = 'Hadrek')) END)::INTEGER AS hadrek
FROM chapter_texts
