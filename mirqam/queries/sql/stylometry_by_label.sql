-- The mean, spread and range of each measure, for human and machine text under each method.
WITH {{with_style}}
SELECT method, label, feature, count(*) AS texts, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS minimum, max(value) AS maximum
FROM style_values
WHERE in_corpus
GROUP BY method, label, feature
