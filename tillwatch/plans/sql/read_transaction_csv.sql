SELECT line_id AS tx_id,
       max(as_integer) FILTER (name = 'id_user') AS id_user,
       max(as_time) FILTER (name = 'timestamp_tr') AS timestamp_tr,
       max(as_decimal) FILTER (name = 'amount') AS amount,
       max(text) FILTER (name = 'status') AS status,
       max(text) FILTER (name = 'error_group') AS error_group,
       max(text) FILTER (name = 'card_mask_hash') AS card_mask_hash,
       max(text) FILTER (name = 'card_holder') AS card_holder,
       max(text) FILTER (name = 'card_type') AS card_type,
       max(text) FILTER (name = 'card_country') AS card_country,
       max(text) FILTER (name = 'payment_country') AS payment_country,
       max(text) FILTER (name = 'transaction_type') AS transaction_type
FROM (${transaction_fields})
WHERE reason IS NULL
GROUP BY line_id
