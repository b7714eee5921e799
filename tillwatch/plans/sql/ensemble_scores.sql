SELECT id_user, is_fraud, avg(s.prob) AS prob, min(s.prob) AS prob_min, max(s.prob) AS prob_max
FROM (${train_scores}) s
GROUP BY id_user, is_fraud
