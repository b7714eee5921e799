SELECT id_user,
       count(*) AS trans_count,
       max(users_per_card) AS max_users_per_card,
       max(geo_mismatch_score) AS max_geo_mismatch_score,
       avg(is_micro_payment) AS micro_share,
       avg(is_prepaid_card) AS prepaid_share,
       avg(is_suspicious_cardholder) AS suspicious_holder_share,
       avg(name_in_email) AS name_in_email_share,
       min(nullif(seconds_since_last_trans, -1)) AS min_gap_seconds,
       median(nullif(seconds_since_last_trans, -1)) AS median_gap_seconds
FROM (${build_transaction_features})
WHERE id_user IS NOT NULL
GROUP BY id_user
