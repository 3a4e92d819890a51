-- The ten accounts with the highest reputation (ties by account_id) and their posts.
WITH p AS (SELECT DISTINCT ON (post_id) * FROM forum_posts),
top AS (
  SELECT account_id, user_name, reputation,
         row_number() OVER (ORDER BY reputation DESC, account_id) AS rank
  FROM accounts
  QUALIFY rank <= 10
)
SELECT CAST(top.rank AS INTEGER) AS rank, top.account_id, top.user_name, top.reputation,
       (SELECT count(*) FROM p WHERE p.owner_id = top.account_id) AS posts
FROM top
