SELECT col_a AS feature, corr,
       (row_number() OVER (ORDER BY round(corr, 12) DESC NULLS LAST, col_a))::INT AS rank
FROM (${feature_correlations})
WHERE col_b = 'is_fraud' AND col_a <> 'is_fraud'
QUALIFY rank <= 10
