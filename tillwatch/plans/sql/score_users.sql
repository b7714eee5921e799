WITH scored AS MATERIALIZED (${test_features})
SELECT id_user, fold, margin, prob FROM (${scores_of_users})
