SELECT id_user, feature, is_fraud, value, if(value < whisker_lo, 'low', 'high') AS side
FROM (${spread_values}) JOIN (${feature_box_stats}) USING (feature, is_fraud)
WHERE value NOT BETWEEN whisker_lo AND whisker_hi
