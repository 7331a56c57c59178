-- Result of the anchor_mentions_all_names job over the input tables (DuckDB dialect).
WITH vocab AS (
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split_regex(text, '[ \t\n\v\f\r]+')) AS word FROM chapter_texts WHERE text IS NOT NULL)
WHERE regexp_full_match(word, '[A-Z][a-z]+')
  AND word NOT IN ('A', 'An', 'And', 'As', 'At', 'But', 'By', 'For', 'From', 'He', 'His', 'I', 'In', 'It', 'Not', 'Of', 'On', 'She', 'So', 'That', 'The', 'Then', 'There', 'They', 'This', 'To', 'We', 'With', 'You', 'Your')
GROUP BY word
HAVING count(*) > 100
),
row_anchors AS (
  SELECT c.book, c.row_no, v.word AS anchor
  FROM chapter_texts c JOIN vocab v ON contains(lower(c.text), lower(v.word))
),
row_words AS (
  SELECT book, row_no, word, count(*) AS n
  FROM (
    SELECT book, row_no, regexp_replace(unnest(string_split_regex(text, '[ \t\n\v\f\r]+')), '[^A-Za-z0-9_]', '', 'g') AS word
    FROM chapter_texts WHERE text IS NOT NULL
  )
  WHERE word IN (SELECT word FROM vocab)
  GROUP BY book, row_no, word
)
SELECT a.anchor, w.word, sum(w.n)::BIGINT AS count
FROM row_anchors a JOIN row_words w ON a.book = w.book AND a.row_no = w.row_no
WHERE w.word <> a.anchor
GROUP BY a.anchor, w.word
