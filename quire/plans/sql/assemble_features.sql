-- Result of the assemble_features job over the input tables (DuckDB dialect).
SELECT book, chapter_id, chapter_title, importance,
  [maren::DOUBLE, tobin::DOUBLE, ysolt::DOUBLE, corvane::DOUBLE, skarn::DOUBLE, hadrek::DOUBLE,
   word_count::DOUBLE, sentence_count::DOUBLE, avg_sentence_length::DOUBLE] AS features
FROM labelled_features
WHERE maren IS NOT NULL AND tobin IS NOT NULL AND ysolt IS NOT NULL AND corvane IS NOT NULL AND skarn IS NOT NULL
  AND hadrek IS NOT NULL AND word_count IS NOT NULL AND sentence_count IS NOT NULL AND avg_sentence_length IS NOT NULL
