-- Every post with its owner's name and country (null when unknown).
WITH p AS (SELECT DISTINCT ON (post_id) * FROM forum_posts)
SELECT p.post_id, p.post_type, p.owner_id, p.created_at, p.score,
       a.user_name AS owner_name, a.country AS owner_country
FROM p LEFT JOIN accounts a ON a.account_id = p.owner_id
