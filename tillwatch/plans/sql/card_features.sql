SELECT tx_id, users_per_card, is_prepaid_card FROM (${train_attempt_features})
