WITH observed AS MATERIALIZED (
    SELECT true AS in_train, *
    FROM (WITH scored AS MATERIALIZED (${train_features}) ${inputs_and_score_of_users})
    UNION ALL
    SELECT false, *
    FROM (WITH scored AS MATERIALIZED (${test_features}) ${inputs_and_score_of_users})
),
overall AS (
    SELECT feature, count_if(in_train) AS n_train, count_if(NOT in_train) AS n_test,
           avg(number_value) FILTER (in_train) AS train_mean,
           avg(number_value) FILTER (NOT in_train) AS test_mean,
           round(min(number_value) FILTER (in_train), 6) AS lowest,
           round(max(number_value) FILTER (in_train), 6) AS highest
    FROM observed GROUP BY feature
),
tallies AS (
    SELECT feature, round(number_value, 6) AS number, text_value,
           count_if(in_train) AS train, count_if(NOT in_train) AS test
    FROM observed GROUP BY ALL
),
gaps AS (
    SELECT *, train / n_train - test / n_test AS gap,
           sum(train / n_train - test / n_test) OVER (PARTITION BY feature ORDER BY number) AS so_far
    FROM tallies JOIN overall USING (feature)
)
SELECT feature, train_mean, test_mean,
       if(train_mean IS NULL, sum(abs(gap)) / 2, max(abs(so_far))) AS distance,
       sum(if(number NOT BETWEEN lowest AND highest OR (text_value IS NOT NULL AND train = 0),
              test, 0))::BIGINT AS n_unseen
FROM gaps
GROUP BY feature, train_mean, test_mean
