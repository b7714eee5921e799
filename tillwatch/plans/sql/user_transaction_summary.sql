WITH transactions AS (${train_attempts})
${summary_of_users}
