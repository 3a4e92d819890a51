-- Per owner: first and last post time, posts, questions, answers and total score.
WITH p AS (SELECT DISTINCT ON (post_id) * FROM forum_posts)
SELECT owner_id,
       min(created_at) AS first_post_at,
       max(created_at) AS last_post_at,
       count(*) AS posts,
       count(*) FILTER (WHERE post_type = 'question') AS questions,
       count(*) FILTER (WHERE post_type = 'answer') AS answers,
       CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score
FROM p
WHERE owner_id IS NOT NULL
GROUP BY owner_id
