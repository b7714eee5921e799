SELECT tx_id, id_user, seconds_since_last_trans, user_trans_sequence, cumulative_fails_before,
       has_cvv_error_history
FROM (${train_attempt_features})
