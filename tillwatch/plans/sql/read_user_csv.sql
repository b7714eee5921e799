SELECT line_id,
       max(as_integer) FILTER (name = 'id_user') AS id_user,
       max(as_time) FILTER (name = 'timestamp_reg') AS timestamp_reg,
       max(text) FILTER (name = 'email') AS email,
       max(text) FILTER (name = 'gender') AS gender,
       max(text) FILTER (name = 'reg_country') AS reg_country,
       max(text) FILTER (name = 'traffic_type') AS traffic_type,
       (max(as_integer) FILTER (name = 'is_fraud'))::INT AS is_fraud
FROM (${user_fields})
WHERE reason IS NULL
GROUP BY line_id
