-- The rank-sum form of the ROC-AUC, with tied margins sharing their mean rank.
SELECT fold,
       count(*) FILTER (is_fraud = 1) AS n_fraud,
       count(*) FILTER (is_fraud = 0) AS n_good,
       (sum(mean_rank * is_fraud) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_good, 0)
           AS auc
FROM (
    SELECT fold, is_fraud,
           rank() OVER (PARTITION BY fold ORDER BY margin)
               + (count(*) OVER (PARTITION BY fold, margin) - 1) / 2 AS mean_rank
    FROM (${train_scores})
)
GROUP BY fold
