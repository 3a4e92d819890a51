-- Occurrences of every token in distinct forum posts: markup runs become a space, five
-- entities are decoded, text is NFC-normalized and lower-cased, tokens are maximal runs
-- of Unicode letters or digits.
WITH p AS (SELECT DISTINCT ON (post_id) post_id, body FROM forum_posts),
t AS (
  SELECT replace(replace(replace(replace(replace(
           regexp_replace(body, '<[^>]*>', ' ', 'g'),
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS txt
  FROM p
)
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(nfc_normalize(txt)), '[\p{L}\p{N}]+')) AS word FROM t)
GROUP BY word
