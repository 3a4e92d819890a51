-- Accounts and reputation per normalized country (trimmed, upper-cased, UNKNOWN if empty).
SELECT coalesce(nullif(upper(trim(country)), ''), 'UNKNOWN') AS country,
       count(*) AS accounts,
       avg(reputation) AS mean_reputation,
       max(reputation) AS max_reputation
FROM accounts
GROUP BY 1
