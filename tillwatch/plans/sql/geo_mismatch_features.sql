SELECT tx_id, is_reg_pay_mismatch, is_card_pay_mismatch, is_reg_card_mismatch, geo_mismatch_score
FROM (${build_transaction_features})
