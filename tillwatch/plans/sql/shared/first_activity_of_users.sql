-- Expects: users, transactions
SELECT t.id_user,
       (epoch_us(min(timestamp_tr) OVER own) - epoch_us(timestamp_reg)) / 6e7
           AS mins_to_first_trans,
       (epoch_us(max(timestamp_tr) OVER own) - epoch_us(min(timestamp_tr) OVER own)) / 6e7
           AS activity_duration_mins,
       if(reg_country = payment_country, 1, 0) AS match_reg_pay,
       if(reg_country = card_country, 1, 0) AS match_reg_card,
       if(payment_country = card_country, 1, 0) AS match_pay_card,
       if(match_reg_pay + match_reg_card + match_pay_card = 0, 1, 0) AS total_geo_mismatch,
       card_type,
       transaction_type
FROM transactions t LEFT JOIN users u ON t.id_user = u.id_user
WHERE t.id_user IS NOT NULL
WINDOW own AS (PARTITION BY t.id_user)
QUALIFY row_number() OVER (PARTITION BY t.id_user ORDER BY timestamp_tr NULLS LAST, tx_id) = 1
