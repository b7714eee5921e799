WITH merged AS (${merge_transactions})
${features_of_attempts}
