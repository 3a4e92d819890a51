-- Questions per lower-cased tag with first and last use, each post_id once.
WITH q AS (SELECT DISTINCT ON (post_id) post_id, created_at, tags FROM forum_posts WHERE post_type = 'question'),
t AS (
  SELECT DISTINCT post_id, created_at, tag
  FROM (SELECT post_id, created_at, lower(unnest(regexp_extract_all(tags, '<([^<>]*)>', 1))) AS tag FROM q)
)
SELECT tag, count(*) AS questions, min(created_at) AS first_used, max(created_at) AS last_used
FROM t
GROUP BY tag
