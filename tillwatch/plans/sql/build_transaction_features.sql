WITH merged AS (
    SELECT 'export' AS split,
           m.* REPLACE (p.timestamp_tr AS timestamp_tr, p.timestamp_reg AS timestamp_reg,
                        nullif(amount, 'NaN'::DOUBLE) AS amount)
    FROM merged_export m JOIN (${parse_export_times}) p ON m.tx_id = p.tx_id
)
SELECT * EXCLUDE (split) FROM (${features_of_attempts})
