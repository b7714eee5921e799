-- The lowest id spreads through shared cards until no user hears of a lower one.
WITH RECURSIVE links AS MATERIALIZED (${card_links}),
rings(id_user, ring_id) USING KEY (id_user) AS (
    SELECT DISTINCT id_user, id_user FROM links
    UNION ALL
    SELECT known.id_user, min(lowest)
    FROM (SELECT card, min(ring_id) AS lowest FROM rings JOIN links USING (id_user) GROUP BY card)
    JOIN links USING (card)
    JOIN recurring.rings known USING (id_user)
    WHERE lowest < known.ring_id
    GROUP BY known.id_user
), sizes AS (
    SELECT ring_id,
           count(DISTINCT id_user) AS ring_size,
           count(DISTINCT card) AS ring_cards,
           count(DISTINCT id_user) FILTER (is_fraud = 1) AS ring_fraud_users
    FROM rings JOIN links USING (id_user) LEFT JOIN train_users USING (id_user)
    GROUP BY ring_id
)
FROM rings JOIN sizes USING (ring_id)
