SELECT source,
       name AS column_name,
       count(*) - count(text) AS n_missing,
       count(as_integer) AS n_integer,
       count(as_decimal) - count(as_integer) AS n_decimal,
       count(as_time) AS n_time,
       count(text) - count(as_decimal) - count(as_time) AS n_other,
       CASE WHEN count(text) > 0 AND count(as_integer) = count(text) THEN 'bigint'
            WHEN count(as_decimal) = count(text) THEN 'double'
            WHEN count(as_time) = count(text) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM (
    SELECT 'users' AS source, * FROM (${user_fields})
    UNION ALL
    SELECT 'transactions' AS source, * FROM (${transaction_fields})
)
WHERE fault IS NULL
GROUP BY source, name
