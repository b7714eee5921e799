WITH scored AS MATERIALIZED (${train_features})
${scores_of_users}
