-- Each run's accuracy and weighted F1.
WITH {{with_class_tallies}}
SELECT run_id, sum(support)::BIGINT AS pairs, sum(hits) / pairs AS accuracy,
       sum(f1 * support) / pairs AS weighted_f1
FROM class_tallies
GROUP BY run_id
