WITH users AS (FROM train_users), transactions AS (${train_attempts})
${first_activity_of_users}
