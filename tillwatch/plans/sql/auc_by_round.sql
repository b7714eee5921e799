-- The rank-sum form of the ROC-AUC, with tied margins sharing their mean rank.
WITH scored AS MATERIALIZED (${train_features}),
margins AS (
    SELECT fold, boost_round, is_fraud,
           sum(leaf_units) OVER (PARTITION BY id_user, fold ORDER BY boost_round) AS margin
    FROM (${visits_of_users})
    WHERE leaf_units IS NOT NULL
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY fold, boost_round ORDER BY margin)
               + (count(*) OVER (PARTITION BY fold, boost_round, margin) - 1) / 2 AS mean_rank
    FROM margins
)
SELECT fold, boost_round,
       (sum(mean_rank * is_fraud) - sum(is_fraud) * (sum(is_fraud) + 1) / 2)
           / nullif(sum(is_fraud) * sum(1 - is_fraud), 0) AS auc
FROM ranked
GROUP BY fold, boost_round
