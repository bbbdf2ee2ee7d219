-- The TF-IDF vector of each human text that has cleaned words, from the stored table.
WITH {{with_words}},
terms AS (SELECT record_id AS document, lower(word) AS term, true AS fitted FROM human_words),
{{with_idf}}
SELECT document AS record_id, bucket, weight FROM vectors
