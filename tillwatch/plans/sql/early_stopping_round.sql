WITH curve AS MATERIALIZED (${auc_by_round}),
progress AS (
    SELECT here.fold, best.boost_round AS best_round, best.auc AS best_auc,
           here.boost_round AS stop_round, here.boost_round = best.boost_round + 50 AS stopped_early
    FROM curve here
    JOIN curve best ON here.fold = best.fold AND best.boost_round <= here.boost_round
    WHERE best.auc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY here.fold, here.boost_round ORDER BY best.auc DESC, best.boost_round) = 1
), stops AS (
    FROM progress
    QUALIFY row_number() OVER (
        PARTITION BY fold
        ORDER BY if(stopped_early, stop_round, NULL) NULLS LAST, stop_round DESC) = 1
)
FROM (SELECT DISTINCT fold FROM model_trees) LEFT JOIN stops USING (fold)
