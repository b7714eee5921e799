WITH RECURSIVE links AS MATERIALIZED (${card_links}),
reached(id_user, hops, nearest_fraud_user) USING KEY (id_user) AS (
    SELECT id_user, 0, id_user FROM train_users WHERE is_fraud = 1
    UNION ALL
    SELECT id_user, min(hops) + 1, min(origin)
    FROM (
        SELECT card, min(hops) AS hops, min(nearest_fraud_user) AS origin
        FROM reached JOIN links USING (id_user)
        GROUP BY card
    ) JOIN links USING (card) ANTI JOIN recurring.reached USING (id_user)
    GROUP BY id_user
)
SELECT id_user, hops, nearest_fraud_user FROM test_users LEFT JOIN reached USING (id_user)
