-- The running frequencies of cleaned words over all incoming human texts.
WITH {{with_words}}
SELECT word, count(*) AS count
FROM occurrences
WHERE NOT in_corpus AND label = 'human'
GROUP BY word
