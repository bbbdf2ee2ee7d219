-- The five most characteristic words of each human text, by unhashed TF-IDF.
WITH {{with_words}},
weights AS (
    SELECT record_id, lower(word) AS term, count(*)::INT AS tf,
           count(*) * ln(
               ((SELECT count(DISTINCT record_id) FROM human_words) + 1)
                   / (count(*) OVER (PARTITION BY lower(word)) + 1)
           ) AS weight
    FROM human_words
    GROUP BY record_id, lower(word)
)
SELECT record_id,
       (row_number() OVER (PARTITION BY record_id ORDER BY round(weight, 9) DESC, term))::INT
           AS rank,
       term, tf, weight
FROM weights
QUALIFY rank <= 5
