SELECT feature, avg(abs(shap)) AS mean_abs_shap, avg(shap) AS mean_shap,
       (row_number() OVER (ORDER BY mean_abs_shap DESC, feature))::INT AS rank
FROM (${shap_values})
GROUP BY feature
