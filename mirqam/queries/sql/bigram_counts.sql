-- The full frequency table of adjacent pairs of words.
WITH {{with_words}}
SELECT word || ' ' || next_word AS bigram, count(*) AS count
FROM human_words
WHERE next_word IS NOT NULL
GROUP BY bigram
