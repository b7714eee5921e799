WITH decided AS (
    SELECT f.is_fraud, prob >= (SELECT threshold FROM (${best_threshold})) AS flagged,
           gender, reg_country, traffic_type, card_type, transaction_type
    FROM (${train_features}) f JOIN (${ensemble_scores}) USING (id_user)
), outcomes AS (
    SELECT feature, value, count(*) AS n,
           count(*) FILTER (flagged AND is_fraud = 1) AS tp,
           count(*) FILTER (flagged AND is_fraud = 0) AS fp,
           count(*) FILTER (NOT flagged AND is_fraud = 1) AS fn
    FROM decided UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (is_fraud, flagged))))
    GROUP BY feature, value
)
${rates_of_outcomes}
