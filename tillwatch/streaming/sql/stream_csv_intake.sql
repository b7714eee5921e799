SELECT file_name,
       count(*) AS n_lines,
       count(*) - count(tx_id) - count(reason) AS n_skipped,
       count(tx_id) AS n_loaded,
       count(reason) AS n_rejected,
       coalesce(sum(amount), 0) AS total_amount,
       min(timestamp_tr) AS first_time,
       max(timestamp_tr) AS last_time
FROM transaction_lines
LEFT JOIN (SELECT DISTINCT line_id, reason FROM (${transaction_fields})) USING (line_id)
LEFT JOIN (${read_transaction_csv}) ON line_id = tx_id
GROUP BY file_name
