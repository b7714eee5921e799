-- Values are compared as text. Adding 0 to an amount keeps -0.0 from differing from 0.0.
WITH cells AS (
    SELECT 'train_users' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM train_users)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'test_users', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM test_users)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'train_transactions', *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (amount + 0::DOUBLE AS amount) FROM train_transactions))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'test_transactions', *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (amount + 0::DOUBLE AS amount) FROM test_transactions))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), loaded AS (
    SELECT * REPLACE (
        if(cell IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null',
                    'None', 'NaN', 'nan', '-NaN', '-nan',
                    '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'),
           NULL, cell) AS cell)
    FROM cells
)
SELECT table_name,
       column_name,
       count(*) AS n_rows,
       count(cell) AS non_null,
       count(DISTINCT cell) AS n_distinct,
       if(column_name IN ('tx_id', 'id_user', 'timestamp_reg', 'timestamp_tr',
                          'amount', 'is_fraud'),
          NULL, coalesce(sum(length(cell)), 0))::BIGINT AS n_chars
FROM loaded
GROUP BY table_name, column_name
