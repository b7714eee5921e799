WITH numbers AS (
    FROM (
        SELECT id_user, COLUMNS(* EXCLUDE (id_user, timestamp_reg, email, gender, reg_country,
                                           traffic_type, card_type, transaction_type))::DOUBLE
        FROM (${train_features})
    ) UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (id_user))))
)
SELECT a.name AS col_a,
       b.name AS col_b,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
           AS corr
FROM numbers a JOIN numbers b USING (id_user)
GROUP BY a.name, b.name
