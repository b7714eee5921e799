SELECT tree_id, fold, boost_round, unnest(nodes, max_depth := 2) FROM model_trees
