WITH lines AS (
    SELECT *, 'id_user,timestamp_tr,amount,status,error_group,card_mask_hash,card_holder,card_type,'
              || 'card_country,payment_country,transaction_type' AS header
    FROM transaction_lines
)
FROM (${fields_of_lines})
