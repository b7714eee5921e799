SELECT card_mask_hash,
       count(DISTINCT id_user) AS n_users,
       count(DISTINCT id_user) FILTER (is_fraud = 1) AS n_fraud_users,
       count(*) AS n_transactions,
       count(*) - count(*) FILTER (lower(status) IN ('success', 'approved')) AS n_failed,
       min(timestamp_tr) AS first_seen,
       max(timestamp_tr) AS last_seen
FROM (FROM train_transactions UNION ALL FROM test_transactions)
LEFT JOIN train_users USING (id_user)
WHERE card_mask_hash IS NOT NULL
GROUP BY card_mask_hash
HAVING n_users >= 2
