WITH lines AS (
    SELECT *, 'id_user,timestamp_reg,email,gender,reg_country,traffic_type,is_fraud' AS header
    FROM user_lines
)
FROM (${fields_of_lines})
