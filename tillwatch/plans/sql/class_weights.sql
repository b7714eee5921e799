SELECT id_user,
       is_fraud,
       if(is_fraud = 1,
          count(*) FILTER (is_fraud = 0) OVER () / count(*) FILTER (is_fraud = 1) OVER (),
          1) AS ratio_weight,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_fraud)) AS balanced_weight
FROM train_users
