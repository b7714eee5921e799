-- Expects: scored, rows of user features. One row per user and model input.
SELECT id_user, feature, number_value, NULL::VARCHAR AS text_value
FROM (
    SELECT id_user, COLUMNS(* EXCLUDE (id_user, timestamp_reg, email, is_fraud, gender, reg_country,
                                       traffic_type, card_type, transaction_type))::DOUBLE
    FROM scored
) UNPIVOT (number_value FOR feature IN (COLUMNS(* EXCLUDE (id_user))))
UNION ALL
SELECT id_user, feature, NULL, text_value
FROM scored UNPIVOT INCLUDE NULLS (
    text_value FOR feature IN (gender, reg_country, traffic_type, card_type, transaction_type))
