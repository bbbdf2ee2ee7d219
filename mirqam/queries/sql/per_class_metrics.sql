-- Precision, recall and F1 for every class of every run.
WITH {{with_class_tallies}}
SELECT run_id, class_index, support, predicted, hits,
       if(predicted > 0, hits / predicted, 0) AS precision,
       if(support > 0, hits / support, 0) AS recall, f1
FROM class_tallies
