-- Result of the name_pairs_report job over the input tables (DuckDB dialect).
WITH vocab AS (
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split_regex(text, '[ \t\n\v\f\r]+')) AS word FROM chapter_texts WHERE text IS NOT NULL)
WHERE regexp_full_match(word, '[A-Z][a-z]+')
  AND word NOT IN ('A', 'An', 'And', 'As', 'At', 'But', 'By', 'For', 'From', 'He', 'His', 'I', 'In', 'It', 'Not', 'Of', 'On', 'She', 'So', 'That', 'The', 'Then', 'There', 'They', 'This', 'To', 'We', 'With', 'You', 'Your')
GROUP BY word
HAVING count(*) > 100
),
positioned AS (
  SELECT book, row_no, unnest(toks) AS word, unnest(range(len(toks))) AS pos
  FROM (SELECT book, row_no, string_split_regex(text, '[ \t\n\v\f\r]+') AS toks FROM chapter_texts WHERE text IS NOT NULL)
),
mentions AS (SELECT * FROM positioned WHERE word IN (SELECT word FROM vocab))
SELECT a.word AS char1, b.word AS char2, count(*)::BIGINT AS count
FROM mentions a JOIN mentions b ON a.book = b.book AND a.row_no = b.row_no AND b.pos > a.pos AND b.pos - a.pos <= 50
GROUP BY ALL
