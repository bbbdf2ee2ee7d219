-- Every word and punctuation token of the human texts, with its position.
WITH {{with_texts}}
SELECT *, regexp_full_match(token, '[\pL\pN_]+') AS is_word
FROM (
    SELECT record_id, unnest(range(len(tokens)))::INT AS position, unnest(tokens) AS token
    FROM texts
    WHERE in_corpus AND label = 'human'
)
