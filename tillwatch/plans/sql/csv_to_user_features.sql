WITH users AS (
    SELECT * EXCLUDE (line_id)
    FROM (${read_user_csv})
    WHERE id_user IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id_user)
), transactions AS (${read_transaction_csv})
${features_of_users}
