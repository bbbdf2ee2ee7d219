-- The vector of each incoming message under weights fitted on the corpus, saved and loaded.
WITH {{with_words}},
terms AS (
    SELECT {'kind': 'record', 'id': record_id} AS document, lower(word) AS term, true AS fitted
    FROM human_words
    UNION ALL
    SELECT {'kind': 'message', 'id': message_id}, lower(unnest(words)), false FROM distinct_messages
),
{{with_idf}}
SELECT document.id AS message_id, bucket, weight FROM vectors WHERE document.kind = 'message'
