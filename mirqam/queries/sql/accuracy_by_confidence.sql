-- Each run's trade-off between accuracy and coverage as its confidence threshold moves.
SELECT DISTINCT run_id, confidence AS threshold, count(*) OVER trusted AS kept,
       kept / count(*) OVER (PARTITION BY run_id) AS coverage,
       count(*) FILTER (label = prediction) OVER trusted / kept AS accuracy
FROM prediction_log
WHERE NOT isnan(label) AND NOT isnan(prediction) AND NOT isnan(confidence)
WINDOW trusted AS (PARTITION BY run_id ORDER BY confidence DESC)
