-- Result of the read_chapter_csv job over the input tables (DuckDB dialect).
SELECT book, row_no, chapter_id, chapter_title, text FROM chapter_texts
