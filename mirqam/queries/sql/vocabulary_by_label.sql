-- The vocabulary richness of human and machine text under each generation method.
WITH {{with_words}},
groups AS (
    SELECT method, label, count(*) FILTER (len(words) > 0) AS texts, flatten(list(words)) AS words
    FROM cleaned
    WHERE in_corpus
    GROUP BY method, label
)
SELECT method, label, texts, len(words) AS tokens, len(list_distinct(words)) AS types,
       coalesce(len([1 FOR n IN map_values(list_histogram(words)) IF n = 1]), 0) AS hapaxes,
       if(tokens > 0, types / tokens, 0) AS ttr
FROM groups
