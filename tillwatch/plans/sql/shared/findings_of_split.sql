-- Expects: users, transactions
SELECT check_name, n_found, n_checked
FROM (
    SELECT count(*) AS n_checked,
           count(*) - count(t.id_user) AS null_user,
           count(*) - count(timestamp_tr) AS null_time,
           count(*) - count(amount) AS null_amount,
           count(t.id_user) - count(u.id_user) AS unknown_user,
           count(*) FILTER (timestamp_tr < timestamp_reg) AS before_registration,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (tx_id) FROM transactions))
               AS repeated_row
    FROM transactions t LEFT JOIN users u ON t.id_user = u.id_user
) UNPIVOT (n_found FOR check_name IN (COLUMNS(* EXCLUDE (n_checked))))
UNION ALL
SELECT 'null_registration', count(*) - count(timestamp_reg), count(*) FROM users
UNION ALL
SELECT 'no_transactions', count(*), (SELECT count(*) FROM users)
FROM users ANTI JOIN transactions USING (id_user)
