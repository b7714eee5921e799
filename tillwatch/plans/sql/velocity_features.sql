SELECT tx_id, mins_since_reg, seconds_since_last_trans, trans_hour, trans_day_of_week
FROM (${train_attempt_features})
