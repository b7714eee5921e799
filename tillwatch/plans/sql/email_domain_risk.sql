SELECT lower(trim(string_split(email, '@')[2], ' ')) AS email_domain,
       count(*) AS n,
       count(*) FILTER (is_fraud = 1) AS n_fraud,
       100 * n_fraud / n AS rate_pct,
       avg(len(regexp_extract_all(email, '\p{Nd}'))) AS mean_digits
FROM train_users
WHERE email LIKE '%@%'
GROUP BY 1
