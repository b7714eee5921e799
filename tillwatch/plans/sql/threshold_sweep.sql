WITH outcomes AS (
    SELECT threshold_pct,
           threshold_pct / 100 AS threshold,
           count(*) FILTER (prob >= threshold_pct / 100 AND is_fraud = 1) AS tp,
           count(*) FILTER (prob >= threshold_pct / 100 AND is_fraud = 0) AS fp,
           count(*) FILTER (prob < threshold_pct / 100 AND is_fraud = 1) AS fn
    FROM (SELECT *, unnest(range(10, 90, 2))::INT AS threshold_pct FROM (${ensemble_scores}))
    GROUP BY threshold_pct
)
${rates_of_outcomes}
