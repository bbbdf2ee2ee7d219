usable AS (FROM prediction_log WHERE NOT isnan(label) AND NOT isnan(prediction)),
class_tallies AS (
    SELECT run_id, class_index,
           count(*) FILTER (label = class_index) AS support,
           count(*) FILTER (prediction = class_index) AS predicted,
           count(*) FILTER (label = prediction) AS hits,
           2 * hits / (support + predicted) AS f1
    FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class_index FROM usable)
    GROUP BY run_id, class_index
)
