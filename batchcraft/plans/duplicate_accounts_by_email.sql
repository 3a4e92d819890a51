-- Normalized e-mail addresses held by two or more accounts.
SELECT lower(trim(email)) AS email, count(*) AS accounts, list_sort(list(account_id)) AS account_ids
FROM accounts
WHERE nullif(lower(trim(email)), '') IS NOT NULL
GROUP BY 1
HAVING count(*) >= 2
