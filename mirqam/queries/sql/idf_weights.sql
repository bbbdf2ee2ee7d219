-- The document frequency and IDF weight of all 5,000 buckets over the human texts.
WITH {{with_words}},
terms AS (SELECT record_id AS document, lower(word) AS term, true AS fitted FROM human_words),
{{with_idf}}
SELECT bucket, df, idf.idf FROM idf
