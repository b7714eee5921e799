-- Expects: users, transactions
SELECT u.*,
       coalesce(trans_count, 0) AS trans_count,
       coalesce(total_amount, 0) AS total_amount,
       coalesce(mean_amount, 0) AS mean_amount,
       coalesce(fail_count, 0) AS fail_count,
       coalesce(success_count, 0) AS success_count,
       coalesce(unique_cards, 0) AS unique_cards,
       coalesce(unique_pay_countries, 0) AS unique_pay_countries,
       coalesce(unique_error_groups, 0) AS unique_error_groups,
       coalesce(success_rate, 0) AS success_rate,
       coalesce(mins_to_first_trans, 0) AS mins_to_first_trans,
       coalesce(activity_duration_mins, 0) AS activity_duration_mins,
       coalesce(match_reg_pay, 0) AS match_reg_pay,
       coalesce(match_reg_card, 0) AS match_reg_card,
       coalesce(match_pay_card, 0) AS match_pay_card,
       coalesce(total_geo_mismatch, 0) AS total_geo_mismatch,
       coalesce(card_type, 'unknown') AS card_type,
       coalesce(transaction_type, 'unknown') AS transaction_type
FROM users u
LEFT JOIN (${summary_of_users}) s ON u.id_user = s.id_user
LEFT JOIN (${first_activity_of_users}) f ON u.id_user = f.id_user
