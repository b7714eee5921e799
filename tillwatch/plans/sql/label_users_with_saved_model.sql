SELECT *, if(prob >= threshold, 1, 0) AS is_fraud
FROM (
    SELECT id_user, avg(prob) AS prob, (SELECT threshold FROM (${best_threshold})) AS threshold
    FROM (${score_users})
    GROUP BY id_user
)
