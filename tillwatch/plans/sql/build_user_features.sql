SELECT 'train' AS split, * FROM (${train_features})
UNION ALL
SELECT 'test' AS split, * FROM (${test_features})
