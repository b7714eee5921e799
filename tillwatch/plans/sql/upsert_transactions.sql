SELECT * REPLACE (nullif(amount, 'NaN'::DOUBLE) AS amount)
FROM (FROM train_transactions UNION ALL BY NAME SELECT * EXCLUDE (changed_at) FROM transaction_feed)
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY change_id DESC NULLS LAST) = 1
