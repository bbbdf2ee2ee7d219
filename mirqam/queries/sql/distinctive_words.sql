-- Every word with how much more machines use it than people do.
WITH {{with_words}},
usage AS (
    SELECT word, count(*) FILTER (label = 'human') AS human_count,
           count(*) FILTER (label = 'ai') AS ai_count
    FROM occurrences
    WHERE in_corpus
    GROUP BY word
)
SELECT *,
       ((ai_count + 1) / (sum(ai_count) OVER () + count(*) OVER ()))
           / ((human_count + 1) / (sum(human_count) OVER () + count(*) OVER ())) AS usage_ratio
FROM usage
