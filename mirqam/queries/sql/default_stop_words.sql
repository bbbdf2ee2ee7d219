-- Each entry of the built-in stop list with the number of the human texts' tokens that equal it.
WITH {{with_texts}},
tokens AS (SELECT unnest(tokens) AS token FROM texts WHERE in_corpus AND label = 'human')
SELECT word, count(token) AS count
FROM (SELECT unnest({{built_in_stop_words}}) AS word) LEFT JOIN tokens ON token = word
GROUP BY word
