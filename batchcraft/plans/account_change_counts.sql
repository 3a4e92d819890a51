-- Changes and distinct accounts per day and operation, copies of a change_seq once.
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM account_updates)
SELECT CAST(changed_at AS DATE) AS day, op, count(*) AS changes, count(DISTINCT account_id) AS accounts
FROM c
GROUP BY 1, 2
