-- The full frequency table of words.
WITH {{with_words}}
SELECT word, count(*) AS count FROM human_words GROUP BY word
