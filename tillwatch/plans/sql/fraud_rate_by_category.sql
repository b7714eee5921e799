SELECT feature, value, count(*) AS n, count(*) FILTER (is_fraud = 1) AS n_fraud,
       100 * n_fraud / n AS rate_pct,
       (row_number() OVER (PARTITION BY feature ORDER BY rate_pct DESC, value))::INT AS rank
FROM (
    SELECT is_fraud, card_type, transaction_type, match_reg_pay::VARCHAR AS match_reg_pay,
           total_geo_mismatch::VARCHAR AS total_geo_mismatch
    FROM (${train_features})
) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (is_fraud))))
GROUP BY feature, value
