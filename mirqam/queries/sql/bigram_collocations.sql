-- Bigrams seen five times or more, with how far they exceed what chance predicts.
WITH {{with_words}}
SELECT word AS first_word, next_word AS second_word, count(*) AS count,
       count(*) * sum(count(*)) OVER ()
           / (sum(count(*)) OVER (PARTITION BY word) * sum(count(*)) OVER (PARTITION BY next_word))
           AS lift
FROM human_words
WHERE next_word IS NOT NULL
GROUP BY word, next_word
QUALIFY count(*) >= 5
