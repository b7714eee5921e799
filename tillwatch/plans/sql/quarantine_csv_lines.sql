SELECT 'users' AS source, line_id, file_name, raw_line, reason
FROM (${user_fields})
WHERE reason IS NOT NULL
UNION
SELECT 'transactions' AS source, line_id, file_name, raw_line, reason
FROM (${transaction_fields})
WHERE reason IS NOT NULL
