WITH merged AS (FROM (${merge_transactions}) WHERE split = 'train')
${features_of_attempts}
