-- The human texts' whole vocabulary by rank, with the share of tokens covered so far.
SELECT row_number() OVER by_frequency AS rank, word, count,
       sum(count) OVER by_frequency / sum(count) OVER () AS coverage
FROM ({{word_counts}})
WINDOW by_frequency AS (ORDER BY count DESC, word)
