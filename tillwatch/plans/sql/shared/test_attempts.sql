SELECT * REPLACE (nullif(amount, 'NaN'::DOUBLE) AS amount) FROM test_transactions
