-- Expects: scored, rows of user features. One row per user and node that the user passes.
-- Leaf values are in whole units of 2 ** -80, so that their sums are exact in any order.
WITH RECURSIVE tree_nodes AS MATERIALIZED (${model_nodes}),
inputs AS MATERIALIZED (${inputs_of_users}),
visits AS (
    SELECT id_user, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node
    FROM scored
    UNION ALL
    SELECT id_user, tree_id,
           if(number_value <= threshold OR list_contains(categories, text_value),
              left_child, right_child)
    FROM visits JOIN tree_nodes USING (tree_id, node) JOIN inputs USING (id_user, feature)
)
SELECT id_user, is_fraud, fold, boost_round, tree_id, node,
       (leaf_value * 2 ** 80)::HUGEINT AS leaf_units
FROM visits JOIN tree_nodes USING (tree_id, node) JOIN scored USING (id_user)
