WITH scored AS MATERIALIZED (${train_features}),
explained AS MATERIALIZED (FROM (${model_nodes}) WHERE fold = (SELECT max(fold) FROM model_trees))
SELECT *,
       (SELECT sum(leaf.leaf_value * leaf.cover / root.cover)
        FROM explained leaf
        JOIN explained root ON leaf.tree_id = root.tree_id AND root.node = 0) AS base
FROM (${attributions_of_users})
