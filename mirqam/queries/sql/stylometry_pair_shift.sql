-- How each generation method moves each measure away from the human original, pair by pair.
WITH {{with_style}},
shifts AS (
    SELECT method, feature, sum(if(label = 'ai', value, -value)) AS shift
    FROM style_values
    WHERE in_corpus
    GROUP BY record_id, method, feature
    HAVING count(*) = 2
)
SELECT method, feature, count(*) AS pairs, count(*) FILTER (shift > 1e-9) AS raised,
       count(*) FILTER (shift < -1e-9) AS lowered, avg(shift) AS mean_shift
FROM shifts
GROUP BY method, feature
