-- The IDF weights of the corpus, kept current with each distinct incoming message.
WITH {{with_words}},
terms AS (
    SELECT {'kind': 'record', 'id': record_id} AS document, lower(word) AS term, true AS fitted
    FROM human_words
    UNION ALL
    SELECT {'kind': 'message', 'id': message_id}, lower(unnest(words)), true FROM distinct_messages
),
{{with_idf}}
FROM idf
