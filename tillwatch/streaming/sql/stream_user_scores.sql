SELECT id_user, trans_count, avg(s.prob) AS prob, if(avg(s.prob) >= 0.5, 1, 0) AS is_fraud
FROM (${test_features}) JOIN (${score_users}) s USING (id_user)
GROUP BY id_user, trans_count
