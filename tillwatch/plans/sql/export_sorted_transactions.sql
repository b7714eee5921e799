SELECT row_number() OVER (ORDER BY id_user NULLS LAST, timestamp_tr NULLS LAST, tx_id) AS row_no,
       tx_id, id_user, timestamp_tr, amount,
       nullif(status, '') AS status,
       nullif(error_group, '') AS error_group,
       nullif(card_mask_hash, '') AS card_mask_hash,
       nullif(card_holder, '') AS card_holder,
       nullif(card_type, '') AS card_type,
       nullif(card_country, '') AS card_country,
       nullif(payment_country, '') AS payment_country,
       nullif(transaction_type, '') AS transaction_type
FROM (${train_attempts})
