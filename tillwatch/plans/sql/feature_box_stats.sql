WITH spread AS (${spread_values}),
boxes AS (
    SELECT feature, is_fraud, count(*) AS n, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM spread
    GROUP BY ALL
), whiskered AS (
    SELECT feature, is_fraud, n, q1, median, q3,
           least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS whisker_lo,
           greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS whisker_hi
    FROM boxes JOIN spread USING (feature, is_fraud)
    GROUP BY feature, is_fraud, n, q1, median, q3
)
SELECT whiskered.*, count(*) FILTER (value NOT BETWEEN whisker_lo AND whisker_hi) AS n_outliers
FROM whiskered JOIN spread USING (feature, is_fraud)
GROUP BY ALL
