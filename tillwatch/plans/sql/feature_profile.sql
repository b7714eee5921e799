WITH features AS (${train_features})
SELECT column_name,
       CASE WHEN column_type IN ('INTEGER', 'BIGINT') THEN 'integer'
            WHEN column_type = 'DOUBLE' THEN 'float'
            WHEN column_type = 'VARCHAR' THEN 'text'
            ELSE 'time' END AS kind,
       non_null,
       (SELECT count(*) FROM features) AS n_rows,
       (count(*) OVER ())::INT AS n_cols
FROM (
    FROM (SELECT count(COLUMNS(*)) FROM features) UNPIVOT (non_null FOR column_name IN (COLUMNS(*)))
) JOIN (
    FROM (SELECT typeof(min(COLUMNS(*))) FROM features)
        UNPIVOT (column_type FOR column_name IN (COLUMNS(*)))
) USING (column_name)
