-- Expects: scored, rows of user features.
SELECT id_user, is_fraud, fold, sum(leaf_units) / 2 ** 80 AS margin, 1 / (1 + exp(-margin)) AS prob
FROM (${visits_of_users})
GROUP BY id_user, is_fraud, fold
