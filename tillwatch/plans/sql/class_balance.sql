SELECT is_fraud,
       count(*) AS n,
       100 * count(*) / (SELECT count(*) FROM train_users) AS pct,
       (SELECT count(*) FILTER (is_fraud = 0) / nullif(count(*) FILTER (is_fraud = 1), 0)
        FROM train_users) AS imbalance_ratio
FROM train_users
GROUP BY is_fraud
