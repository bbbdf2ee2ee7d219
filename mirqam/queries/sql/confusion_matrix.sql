-- Which classes each run mistakes for which.
SELECT run_id, label, prediction, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, label) AS label_share
FROM prediction_log
WHERE NOT isnan(label) AND NOT isnan(prediction)
GROUP BY run_id, label, prediction
