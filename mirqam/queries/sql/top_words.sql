-- The 15 most frequent words.
FROM ({{word_counts}}) ORDER BY count DESC, word LIMIT 15
