WITH users AS (FROM train_users), transactions AS (${upsert_transactions}),
touched AS (
    SELECT id_user FROM transactions WHERE change_id IS NOT NULL
    UNION
    SELECT id_user FROM train_transactions SEMI JOIN transaction_feed USING (tx_id)
)
SELECT *, coalesce(id_user IN (FROM touched), false) AS refreshed FROM (${features_of_users})
