SELECT feature, value, count(*) AS n, count(DISTINCT id_user) AS n_users,
       count(*) FILTER (is_fraud = 1) AS n_fraud, 100 * n_fraud / n AS rate_pct
FROM (${build_transaction_features}) UNPIVOT (
    value FOR feature IN (geo_mismatch_score, name_in_email, is_suspicious_cardholder,
                          is_prepaid_card, is_micro_payment, is_round_amount,
                          has_cvv_error_history))
WHERE is_fraud IS NOT NULL
GROUP BY feature, value
