SELECT tx_id, email_domain, email_digits_count, name_in_email, is_suspicious_cardholder
FROM (${build_transaction_features})
