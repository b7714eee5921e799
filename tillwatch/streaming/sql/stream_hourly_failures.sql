SELECT timezone('UTC', date_trunc('hour', timezone('UTC', timestamp_tr))) AS hour_start,
       count(*) AS n,
       count(*) - count(*) FILTER (lower(status) IN ('success', 'approved')) AS n_failed,
       count(*) FILTER (error_group ILIKE '%cvv%') AS n_cvv_errors,
       count(*) FILTER (amount < 2) AS n_micro,
       n_failed / n AS fail_rate,
       coalesce(sum(amount), 0) AS total_amount
FROM (${train_attempts})
WHERE timestamp_tr IS NOT NULL
GROUP BY 1
