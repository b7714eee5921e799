WITH profile AS (${feature_profile})
SELECT 'shape' AS section, 'rows' AS item, '' AS detail, max(n_rows)::DOUBLE AS value FROM profile
UNION ALL SELECT 'shape', 'columns', '', max(n_cols) FROM profile
UNION ALL SELECT 'non_null', column_name, '', non_null FROM profile
UNION ALL SELECT 'class_pct', is_fraud::VARCHAR, '', pct FROM (${class_balance})
UNION ALL SELECT 'median', feature, is_fraud::VARCHAR, median FROM (${feature_box_stats})
UNION ALL SELECT 'fraud_pct', feature, value, rate_pct FROM (${fraud_rate_by_category})
UNION ALL SELECT 'top_corr', feature, '', corr FROM (${top_fraud_correlations})
