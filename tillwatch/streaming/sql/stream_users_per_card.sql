SELECT card_mask_hash,
       sum(n)::BIGINT AS n_transactions,
       count(id_user) AS users_per_card,
       (list(first_use ORDER BY first_use NULLS LAST) FILTER (id_user IS NOT NULL))[2]
           AS shared_since
FROM (
    SELECT card_mask_hash, id_user, count(*) AS n, min(timestamp_tr) AS first_use
    FROM train_transactions
    WHERE card_mask_hash IS NOT NULL
    GROUP BY ALL
)
GROUP BY card_mask_hash
