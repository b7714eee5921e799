-- Expects: scored, rows of user features. The ensemble's probability counts as one more input.
SELECT * FROM (${inputs_of_users})
UNION ALL
SELECT id_user, 'prob', avg(prob), NULL FROM (${scores_of_users}) GROUP BY id_user
