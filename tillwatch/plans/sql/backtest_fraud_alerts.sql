-- Each attempt becomes a user of its own, whose transactions are the history up to that attempt.
WITH tuned AS MATERIALIZED (${best_threshold}),
placed AS MATERIALIZED (
    SELECT *,
           row_number() OVER (PARTITION BY id_user ORDER BY timestamp_tr NULLS LAST, tx_id) AS place
    FROM (${train_attempts}) SEMI JOIN train_users USING (id_user)
),
users AS (SELECT u.* REPLACE (tx_id AS id_user) FROM train_users u JOIN placed USING (id_user)),
transactions AS (
    SELECT earlier.* EXCLUDE (place) REPLACE (latest.tx_id AS id_user)
    FROM placed earlier JOIN placed latest
      ON earlier.id_user = latest.id_user AND earlier.place <= latest.place
),
scored AS MATERIALIZED (${features_of_users}),
replayed AS (
    SELECT *, prob >= threshold AS alert,
           min(place) FILTER (prob >= threshold) OVER (PARTITION BY id_user) AS first_alert
    FROM placed
    JOIN (SELECT id_user AS tx_id, avg(prob) AS prob FROM (${scores_of_users}) GROUP BY id_user)
        USING (tx_id), tuned
)
SELECT id_user, is_fraud,
       count(*) FILTER (alert) AS n_alerts,
       max(tx_id) FILTER (place = first_alert) AS alert_tx_id,
       max(first_alert) AS alert_sequence,
       max(prob) FILTER (place = first_alert) AS alert_prob,
       sum(if(place > first_alert AND status = 'success', coalesce(amount, 0), 0))
           FILTER (first_alert IS NOT NULL) AS amount_after,
       max(prob) AS peak_prob,
       arg_max(prob, place) AS final_prob
FROM train_users LEFT JOIN replayed USING (id_user)
GROUP BY id_user, is_fraud
