SELECT tx_id, is_micro_payment, is_round_amount, amount_vs_user_avg
FROM (${train_attempt_features})
