WITH outcomes AS (
    SELECT fold,
           count(*) FILTER (prob >= 0.5 AND is_fraud = 1) AS tp,
           count(*) FILTER (prob >= 0.5 AND is_fraud = 0) AS fp,
           count(*) FILTER (prob < 0.5 AND is_fraud = 1) AS fn,
           count(*) FILTER (prob < 0.5 AND is_fraud = 0) AS tn
    FROM (${train_scores})
    GROUP BY fold
)
${rates_of_outcomes}
