WITH texts AS (SELECT unnest([timestamp_tr, timestamp_reg]) AS text FROM merged_export),
readings AS (${readings_of_texts})
SELECT tx_id,
       paid.as_time AS timestamp_tr,
       joined.as_time AS timestamp_reg,
       if((paid.text IS NULL) = (paid.as_time IS NULL)
              AND (joined.text IS NULL) = (joined.as_time IS NULL), 1, 0) AS strict_ok
FROM merged_export m
LEFT JOIN readings paid ON m.timestamp_tr = paid.text
LEFT JOIN readings joined ON m.timestamp_reg = joined.text
