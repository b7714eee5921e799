SELECT tx_id,
       if(card_mask_hash IS NULL, NULL, count(DISTINCT id_user) OVER card) AS users_per_card_so_far,
       if(id_user IS NULL, NULL, count(DISTINCT card_mask_hash) OVER own) AS unique_cards_so_far,
       if(id_user IS NULL, NULL, amount / nullif(avg(amount) OVER own + 1e-3, 0))
           AS amount_vs_avg_so_far
FROM (${train_attempts})
WINDOW card AS (PARTITION BY card_mask_hash ORDER BY timestamp_tr NULLS LAST, tx_id),
       own AS (PARTITION BY id_user ORDER BY timestamp_tr NULLS LAST, tx_id)
