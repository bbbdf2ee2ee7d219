-- The 100 most frequent words, as read back from the CSV file written for a word cloud.
FROM ({{word_counts}}) ORDER BY count DESC, word LIMIT 100
