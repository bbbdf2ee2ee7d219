-- Top words, top bigrams and type-token ratio in one report; also exports the word cloud.
WITH richness AS ({{type_token_ratio}})
SELECT section, (row_number() OVER (PARTITION BY section ORDER BY count DESC, term))::INT AS rank,
       term, count, NULL::DOUBLE AS ratio
FROM (
    SELECT 'word' AS section, word AS term, count FROM ({{top_words}})
    UNION ALL SELECT 'bigram', bigram, count FROM ({{top_bigrams}})
)
UNION ALL SELECT 'tokens', 1, NULL, tokens, NULL FROM richness
UNION ALL SELECT 'types', 1, NULL, types, NULL FROM richness
UNION ALL SELECT 'ttr', 1, NULL, NULL, ttr FROM richness
