SELECT reg AS reg_country, card AS card_country, pay AS payment_country,
       if(reg = pay AND reg <> 'unknown', 0, 1) + if(card = pay AND card <> 'unknown', 0, 1)
           + if(reg = card AND reg <> 'unknown', 0, 1) AS geo_mismatch_score,
       count(*) AS n,
       count(DISTINCT id_user) AS n_users,
       count(DISTINCT id_user) FILTER (is_fraud = 1) AS n_fraud_users,
       100 * n_fraud_users / n_users AS rate_pct
FROM (
    SELECT id_user, is_fraud, coalesce(reg_country, 'unknown') AS reg,
           coalesce(card_country, 'unknown') AS card, coalesce(payment_country, 'unknown') AS pay
    FROM train_transactions JOIN train_users USING (id_user)
)
GROUP BY reg, card, pay
