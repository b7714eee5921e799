FROM (
    SELECT id_user, is_fraud,
           fail_count::DOUBLE AS fail_count, unique_cards::DOUBLE AS unique_cards,
           ln(if(total_amount > -1, 1 + total_amount, NULL)) AS total_amount,
           ln(if(mins_to_first_trans > -1, 1 + mins_to_first_trans, NULL)) AS mins_to_first_trans,
           ln(1 + activity_duration_mins) AS activity_duration_mins
    FROM (${train_features})
) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (id_user, is_fraud))))
