SELECT 'train' AS split, *
FROM (WITH users AS (FROM train_users), transactions AS (${train_attempts}) ${findings_of_split})
UNION ALL
SELECT 'test' AS split, *
FROM (WITH users AS (FROM test_users), transactions AS (${test_attempts}) ${findings_of_split})
