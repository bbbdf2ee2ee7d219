-- The human texts' tokens, vocabulary and empty texts after each step of cleaning.
WITH {{with_words}},
stages AS (
    SELECT 'raw' AS stage, raw_words AS units FROM human_texts
    UNION ALL
    SELECT 'normalized', regexp_extract_all(normalized, '[^\t-\r\x1C-\x1F\x{85}\pZ]+')
    FROM human_texts
    UNION ALL SELECT 'tokenized', tokens FROM human_texts
    UNION ALL SELECT 'filtered', kept FROM human_texts
    UNION ALL SELECT 'stemmed', words FROM human_texts
)
SELECT stage,
       coalesce(sum(len(units)), 0)::BIGINT AS tokens,
       coalesce(len(list_distinct(flatten(list(units)))), 0) AS types,
       count(*) FILTER (len(units) = 0) AS empty_texts
FROM (SELECT unnest(['raw', 'normalized', 'tokenized', 'filtered', 'stemmed']) AS stage)
LEFT JOIN stages USING (stage)
GROUP BY stage
