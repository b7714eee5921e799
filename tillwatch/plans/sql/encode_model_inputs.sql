WITH features AS (${build_user_features}),
lists AS (
    SELECT list_sort(list_distinct(list(gender))) AS genders,
           list_sort(list_distinct(list(reg_country))) AS countries,
           list_sort(list_distinct(list(traffic_type))) AS channels,
           list_sort(list_distinct(list(card_type))) AS card_types,
           list_sort(list_distinct(list(transaction_type))) AS transaction_types
    FROM features
    WHERE split = 'train'
)
SELECT * EXCLUDE (timestamp_reg, email, gender, reg_country, traffic_type, card_type,
                  transaction_type),
       list_position((SELECT genders FROM lists), gender) - 1 AS gender_code,
       list_position((SELECT countries FROM lists), reg_country) - 1 AS reg_country_code,
       list_position((SELECT channels FROM lists), traffic_type) - 1 AS traffic_type_code,
       list_position((SELECT card_types FROM lists), card_type) - 1 AS card_type_code,
       list_position((SELECT transaction_types FROM lists), transaction_type) - 1
           AS transaction_type_code
FROM features
