-- The 15 most frequent words of every journal.
WITH {{with_words}}
SELECT journal_id,
       (row_number() OVER (PARTITION BY journal_id ORDER BY count(*) DESC, word))::INT AS rank,
       word, count(*) AS count
FROM human_words
GROUP BY journal_id, word
QUALIFY rank <= 15
