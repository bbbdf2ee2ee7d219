-- The stem dictionary: each distinct token of both texts with its light stem and frequency.
WITH {{with_words}}
SELECT token, stem, count(*) AS count
FROM (SELECT unnest(tokens) AS token, unnest(stems) AS stem FROM cleaned WHERE in_corpus)
GROUP BY token, stem
