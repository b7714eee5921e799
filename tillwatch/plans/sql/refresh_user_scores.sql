WITH first_scores AS MATERIALIZED (${ensemble_scores}),
tuned AS MATERIALIZED (${best_threshold}),
scored AS MATERIALIZED (${refresh_user_features}),
new_scores AS (
    SELECT id_user, avg(prob) AS prob FROM (${scores_of_users}) GROUP BY id_user
)
SELECT id_user, f.prob AS prob_before, if(f.prob >= threshold, 1, 0) AS predicted_before,
       n.prob, if(n.prob >= threshold, 1, 0) AS predicted, threshold, refreshed
FROM scored JOIN first_scores f USING (id_user) JOIN new_scores n USING (id_user), tuned
