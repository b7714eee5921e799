-- Expects: scored, rows of user features; and explained, rows of model nodes.
-- The Shapley sum over subsets, leaf by leaf. Each feature on a leaf's path is one bit of a subset.
WITH RECURSIVE steps AS (
    SELECT tree_id, node AS leaf, node, NULL::BOOLEAN AS went_left, 1::DOUBLE AS share, cover
    FROM explained
    WHERE leaf_value IS NOT NULL
    UNION ALL
    SELECT s.tree_id, s.leaf, p.node, s.node = p.left_child, s.cover / p.cover, p.cover
    FROM steps s
    JOIN explained p ON s.tree_id = p.tree_id AND s.node IN (p.left_child, p.right_child)
), inputs AS MATERIALIZED (${inputs_of_users}),
path_features AS MATERIALIZED (
    SELECT tree_id, leaf, feature, product(share) AS share,
           1 << (row_number() OVER (PARTITION BY tree_id, leaf ORDER BY feature) - 1)::INT AS bit,
           (count(*) OVER (PARTITION BY tree_id, leaf))::INT AS d
    FROM steps JOIN explained USING (tree_id, node)
    WHERE feature IS NOT NULL
    GROUP BY tree_id, leaf, feature
), disagreements AS MATERIALIZED (
    SELECT id_user, tree_id, leaf,
           bit_or(if(went_left = coalesce(
               number_value <= threshold OR list_contains(categories, text_value), false), 0, bit))
               AS against
    FROM steps
    JOIN explained USING (tree_id, node)
    JOIN path_features USING (tree_id, leaf, feature)
    JOIN inputs USING (feature)
    GROUP BY ALL
), subsets AS (
    SELECT tree_id, leaf, known, bit_count(known)::INT AS k,
           product(if(known & bit = 0, share, 1)) AS worth
    FROM (SELECT *, unnest(range(1 << d)) AS known FROM path_features)
    GROUP BY tree_id, leaf, known
), effects AS (
    SELECT tree_id, leaf, against, feature,
           sum((if(against & bit = 0, worth / share, 0) - worth)
               * factorial(k) * factorial(d - k - 1) / factorial(d)) AS effect
    FROM (SELECT DISTINCT tree_id, leaf, against FROM disagreements)
    JOIN subsets USING (tree_id, leaf)
    JOIN path_features USING (tree_id, leaf)
    WHERE known & against = 0 AND known & bit = 0
    GROUP BY ALL
), totals AS (
    SELECT id_user, feature, sum(effect * leaf_value) AS total
    FROM disagreements
    JOIN effects USING (tree_id, leaf, against)
    JOIN (SELECT tree_id, node AS leaf, leaf_value FROM explained) USING (tree_id, leaf)
    GROUP BY ALL
)
SELECT inputs.*, coalesce(total, 0) / (SELECT count(DISTINCT fold) FROM explained) AS shap
FROM inputs LEFT JOIN totals USING (id_user, feature)
