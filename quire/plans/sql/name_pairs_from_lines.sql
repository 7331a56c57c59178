-- Result of the name_pairs_from_lines job over the input tables (DuckDB dialect).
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
),
vocab AS (
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split_regex(text, '[ \t\n\v\f\r]+')) AS word FROM chapters WHERE text IS NOT NULL)
WHERE regexp_full_match(word, '[A-Z][a-z]+')
  AND word NOT IN ('A', 'An', 'And', 'As', 'At', 'But', 'By', 'For', 'From', 'He', 'His', 'I', 'In', 'It', 'Not', 'Of', 'On', 'She', 'So', 'That', 'The', 'Then', 'There', 'They', 'This', 'To', 'We', 'With', 'You', 'Your')
GROUP BY word
HAVING count(*) > 100
),
positioned AS (
  SELECT book, seq, unnest(toks) AS word, unnest(range(len(toks))) AS pos
  FROM (SELECT book, seq, string_split_regex(text, '[ \t\n\v\f\r]+') AS toks FROM chapters WHERE text IS NOT NULL)
),
mentions AS (SELECT * FROM positioned WHERE word IN (SELECT word FROM vocab))
SELECT a.word AS char1, b.word AS char2, count(*)::BIGINT AS count
FROM mentions a JOIN mentions b ON a.book = b.book AND a.seq = b.seq AND b.pos > a.pos AND b.pos - a.pos <= 50
GROUP BY ALL
