WITH spaced AS (
    SELECT *, epoch_us(timestamp_tr) - lag(epoch_us(timestamp_tr))
                  OVER (PARTITION BY id_user ORDER BY timestamp_tr, tx_id) AS gap
    FROM train_transactions
    WHERE id_user IS NOT NULL AND timestamp_tr IS NOT NULL
), numbered AS (
    SELECT *, sum(if(gap <= 300e6, 0, 1)) OVER (PARTITION BY id_user ORDER BY timestamp_tr, tx_id)
                  AS burst
    FROM spaced
)
SELECT first(tx_id ORDER BY timestamp_tr, tx_id) AS first_tx_id,
       id_user,
       min(timestamp_tr) AS started_at,
       max(timestamp_tr) AS ended_at,
       count(*) AS n,
       count(DISTINCT card_mask_hash) AS n_cards,
       count(*) - count(*) FILTER (lower(status) IN ('success', 'approved')) AS n_failed,
       count(*) FILTER (error_group ILIKE '%cvv%') AS n_cvv_errors,
       count(*) FILTER (amount < 2) AS n_micro
FROM numbered
GROUP BY id_user, burst
HAVING count(*) >= 2
