-- Result of the book_chapter_export job over the input tables (DuckDB dialect).
WITH lines AS (
  SELECT book, line_no, regexp_replace(line, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS s FROM book_lines
),
flagged AS (
  SELECT *, regexp_matches(s, '(?i)^chapter[\t\n\x0B\f\r\x{85}\p{Z}]+\p{Nd}') AS is_head FROM lines
),
numbered AS (
  SELECT *,
    sum(is_head::INTEGER) OVER (PARTITION BY book ORDER BY line_no) AS seq,
    lead(s) OVER (PARTITION BY book ORDER BY line_no) AS next_s
  FROM flagged
),
heads AS (
  SELECT book, seq,
    regexp_replace(replace(s, 'Chapter', ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS chapter_id,
    coalesce(next_s, '') AS chapter_title
  FROM numbered WHERE is_head
),
bodies AS (
  SELECT book, seq, string_agg(s, ' ' ORDER BY line_no) AS text
  FROM numbered WHERE NOT is_head AND seq > 0
  GROUP BY book, seq
),
chapters AS (
  SELECT h.book, h.seq::INTEGER AS seq, h.chapter_id, h.chapter_title, coalesce(b.text, '') AS text
  FROM heads h LEFT JOIN bodies b ON h.book = b.book AND h.seq = b.seq
)
SELECT book, seq, chapter_id, chapter_title, text FROM chapters
