SELECT threshold, f1, precision, recall
FROM (${threshold_sweep})
QUALIFY if(max(f1) OVER () = 0, threshold_pct = 50, f1 = max(f1) OVER ())
ORDER BY threshold
LIMIT 1
