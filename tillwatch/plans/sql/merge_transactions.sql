SELECT 'train' AS split, t.*, u.* EXCLUDE (id_user)
FROM (${train_attempts}) t LEFT JOIN train_users u ON t.id_user = u.id_user
UNION ALL BY NAME
SELECT 'test' AS split, t.*, u.* EXCLUDE (id_user)
FROM (${test_attempts}) t LEFT JOIN test_users u ON t.id_user = u.id_user
