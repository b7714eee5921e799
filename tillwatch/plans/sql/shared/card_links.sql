SELECT DISTINCT id_user, card_mask_hash AS card
FROM (FROM train_transactions UNION ALL FROM test_transactions)
WHERE id_user IS NOT NULL
