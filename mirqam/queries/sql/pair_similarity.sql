-- How closely each machine text follows its human original: their cosine in TF-IDF space.
WITH {{with_words}},
terms AS (
    SELECT {'id': record_id, 'label': label} AS document, lower(word) AS term, true AS fitted
    FROM occurrences
    WHERE in_corpus
),
{{with_idf}},
sides AS (
    SELECT document.id AS record_id,
           sum(if(document.label = 'human', weight, 0)) AS human,
           sum(if(document.label = 'ai', weight, 0)) AS ai
    FROM vectors
    GROUP BY document.id, bucket
)
SELECT record_id, method,
       sum(human * ai) / nullif(sqrt(sum(human * human)) * sqrt(sum(ai * ai)), 0) AS cosine
FROM abstracts LEFT JOIN sides USING (record_id)
GROUP BY record_id, method
