FROM (${train_features}) ORDER BY id_user LIMIT 5
