SELECT tx_id, user_trans_sequence, cumulative_fails_before, has_cvv_error_history
FROM (${train_attempt_features})
