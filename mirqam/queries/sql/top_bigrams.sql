-- The 10 most frequent bigrams.
FROM ({{bigram_counts}}) ORDER BY count DESC, bigram LIMIT 10
