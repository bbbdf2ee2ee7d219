-- The 10 most frequent phrases of two to five words, in human and in machine text.
WITH {{with_words}},
phrases AS (
    SELECT label, n::INT AS n,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)])
               AS ngram
    FROM (SELECT label, words, unnest(range(2, 6)) AS n FROM cleaned WHERE in_corpus)
)
SELECT label, n,
       (row_number() OVER (PARTITION BY label, n ORDER BY count(*) DESC, ngram))::INT AS rank,
       ngram, count(*) AS count
FROM phrases
GROUP BY label, n, ngram
QUALIFY rank <= 10
