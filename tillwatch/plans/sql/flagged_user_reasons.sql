WITH flagged AS MATERIALIZED (FROM (${label_users_with_saved_model}) WHERE is_fraud = 1)
SELECT id_user, prob,
       (row_number() OVER (PARTITION BY id_user ORDER BY shap DESC, feature))::INT AS rank,
       feature, number_value, text_value, shap
FROM (
    WITH scored AS MATERIALIZED (FROM (${test_features}) SEMI JOIN flagged USING (id_user)),
    explained AS MATERIALIZED (${model_nodes})
    FROM (${attributions_of_users})
) JOIN flagged USING (id_user)
QUALIFY rank <= 5
