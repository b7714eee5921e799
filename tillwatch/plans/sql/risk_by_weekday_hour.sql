SELECT (isodow(timezone('UTC', timestamp_tr)) - 1)::INT AS trans_day_of_week,
       hour(timezone('UTC', timestamp_tr))::INT AS trans_hour,
       count(*) AS n,
       count(DISTINCT id_user) AS n_users,
       count(*) - count(*) FILTER (lower(status) IN ('success', 'approved')) AS n_failed,
       count(*) FILTER (amount < 2) AS n_micro,
       count(is_fraud) AS n_labelled,
       100 * avg(is_fraud) AS fraud_pct
FROM train_transactions LEFT JOIN train_users USING (id_user)
WHERE timestamp_tr IS NOT NULL
GROUP BY 1, 2
