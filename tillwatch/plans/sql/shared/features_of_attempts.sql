-- Expects: merged, with a column split. At equal times, 'train' comes before 'test'.
SELECT *,
       if(reg_country = payment_country, 0, 1) AS is_reg_pay_mismatch,
       if(card_country = payment_country, 0, 1) AS is_card_pay_mismatch,
       if(reg_country = card_country, 0, 1) AS is_reg_card_mismatch,
       is_reg_pay_mismatch + is_card_pay_mismatch + is_reg_card_mismatch AS geo_mismatch_score,
       string_split(email, '@')[2] AS email_domain,
       len(regexp_extract_all(email, '\p{Nd}'))::INT AS email_digits_count,
       if('UNKNOWN' NOT IN (card_holder, email) AND contains(
              lower(email), nullif(lower(regexp_extract(card_holder, '[^\pZ\t-\r\x85]+')), '')),
          1, 0) AS name_in_email,
       if(upper(card_holder) IN ('UNKNOWN', 'VALUED CUSTOMER', 'CARDHOLDER', 'NO NAME'), 1, 0)
           AS is_suspicious_cardholder,
       if(card_mask_hash IS NULL, NULL, count(DISTINCT id_user) OVER (PARTITION BY card_mask_hash))
           AS users_per_card,
       if(lower(card_type) IN ('prepaid', 'virtual'), 1, 0) AS is_prepaid_card,
       (epoch_us(timestamp_tr) - epoch_us(timestamp_reg)) / 6e7 AS mins_since_reg,
       if(id_user IS NULL, -1,
          coalesce((epoch_us(timestamp_tr) - epoch_us(lag(timestamp_tr) OVER history)) / 1e6, -1))
           AS seconds_since_last_trans,
       hour(timezone('UTC', timestamp_tr))::INT AS trans_hour,
       (isodow(timezone('UTC', timestamp_tr)) - 1)::INT AS trans_day_of_week,
       if(amount < 2, 1, 0) AS is_micro_payment,
       if(amount = floor(amount), 1, 0) AS is_round_amount,
       if(id_user IS NULL, NULL, amount / nullif(avg(amount) OVER (PARTITION BY id_user) + 1e-3, 0))
           AS amount_vs_user_avg,
       if(id_user IS NULL, NULL, row_number() OVER history) AS user_trans_sequence,
       if(id_user IS NULL, NULL,
          count(*) FILTER (lower(status) NOT IN ('success', 'approved')) OVER earlier)
           AS cumulative_fails_before,
       CASE WHEN id_user IS NULL THEN NULL
            WHEN error_group ILIKE '%cvv%' THEN 0
            ELSE if(bool_or(error_group ILIKE '%cvv%') OVER earlier, 1, 0) END
           AS has_cvv_error_history
FROM (
    SELECT * REPLACE (coalesce(card_holder, 'UNKNOWN') AS card_holder,
                      coalesce(email, 'UNKNOWN') AS email,
                      coalesce(card_type, 'UNKNOWN') AS card_type,
                      coalesce(status, 'UNKNOWN') AS status,
                      coalesce(error_group, 'UNKNOWN') AS error_group)
    FROM merged
)
WINDOW history AS (PARTITION BY id_user ORDER BY timestamp_tr NULLS LAST, split DESC, tx_id),
       earlier AS (PARTITION BY id_user ORDER BY timestamp_tr NULLS LAST, split DESC, tx_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
