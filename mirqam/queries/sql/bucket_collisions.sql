-- How many words of the human texts share each bucket, and which of them dominates it.
WITH {{with_words}},
terms AS (SELECT lower(word) AS term, count(*) AS count FROM human_words GROUP BY term),
{{with_buckets}}
SELECT bucket, count(*) AS terms, sum(count)::BIGINT AS occurrences,
       first(term ORDER BY count DESC, term) AS top_term, max(count) / sum(count) AS top_share
FROM hashed
GROUP BY bucket
