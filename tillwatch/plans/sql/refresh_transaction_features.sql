WITH merged AS (
    SELECT 'train' AS split, * FROM (${upsert_transactions}) LEFT JOIN train_users USING (id_user)
)
SELECT tx_id, id_user, users_per_card, seconds_since_last_trans, amount_vs_user_avg,
       user_trans_sequence, cumulative_fails_before, has_cvv_error_history
FROM (${features_of_attempts})
