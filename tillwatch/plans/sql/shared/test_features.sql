WITH users AS (SELECT *, NULL::INT AS is_fraud FROM test_users), transactions AS (${test_attempts})
${features_of_users}
