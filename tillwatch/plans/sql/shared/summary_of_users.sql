-- Expects: transactions
SELECT id_user,
       count(*) AS trans_count,
       coalesce(sum(amount), 0) AS total_amount,
       avg(amount) AS mean_amount,
       count(*) FILTER (status = 'fail') AS fail_count,
       count(*) FILTER (status = 'success') AS success_count,
       count(DISTINCT card_mask_hash) AS unique_cards,
       count(DISTINCT payment_country) AS unique_pay_countries,
       count(DISTINCT error_group) AS unique_error_groups,
       count(*) FILTER (status = 'success') / count(*) AS success_rate
FROM transactions
WHERE id_user IS NOT NULL
GROUP BY id_user
