WITH merged AS (
    SELECT 'train' AS split, * REPLACE (nullif(amount, 'NaN'::DOUBLE) AS amount)
    FROM (SELECT DISTINCT * FROM transaction_feed) LEFT JOIN train_users USING (id_user)
)
SELECT change_id, tx_id, id_user, is_reg_pay_mismatch, is_card_pay_mismatch, is_reg_card_mismatch,
       geo_mismatch_score, email_domain, email_digits_count, name_in_email,
       is_suspicious_cardholder, is_prepaid_card, mins_since_reg, trans_hour, trans_day_of_week,
       is_micro_payment, is_round_amount
FROM (${features_of_attempts})
