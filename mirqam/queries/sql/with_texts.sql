-- Every text of the corpus and of the incoming messages, with its raw words and its tokens.
texts AS (
    SELECT *,
           regexp_extract_all(coalesce(text, ''), '[^\t-\r\x1C-\x1F\x{85}\pZ]+') AS raw_words,
           regexp_replace(coalesce(text, ''), '[\x{064B}-\x{0652}]', '', 'g') AS normalized,
           regexp_extract_all(normalized, '[\pL\pN_]+|[^\pL\pN_\t-\r\x1C-\x1F\x{85}\pZ]+') AS tokens
    FROM (
        SELECT * EXCLUDE (original_abstract, generated_abstract),
               message_id IS NULL AS in_corpus,
               unnest(['human', 'ai']) AS label,
               unnest([original_abstract, generated_abstract]) AS text
        FROM (FROM abstracts UNION ALL BY NAME FROM incoming_abstracts)
    )
)
