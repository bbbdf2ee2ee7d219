-- The human texts' number of words, number of distinct words, and the ratio of the two.
WITH {{with_words}}
SELECT count(*) AS tokens, count(DISTINCT word) AS types, if(tokens > 0, types / tokens, 0) AS ttr
FROM human_words
