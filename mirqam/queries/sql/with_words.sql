{{with_texts}},
-- Each text with the stems of all its tokens, its tokens less stop words, and its cleaned words.
cleaned AS (
    SELECT texts.*,
           list_transform(tokens, lambda token: regexp_replace(
               token,
               '^(?:وال|بال|كال|فال|لل|ال|و|ي|ت)?(.{2,}?)(?:ها|ان|ات|ون|ين|يه|ية|ه|ة|ي|ن)?$',
               '\1'
           )) AS stems,
           list_transform(tokens, lambda token: NOT list_contains(stop_list, token)) AS is_kept,
           list_where(tokens, is_kept) AS kept,
           list_where(stems, is_kept) AS words
    FROM texts, (SELECT coalesce(list(word), []) AS stop_list FROM stop_words)
),
-- One row per occurrence of a cleaned word, with the word that follows it.
occurrences AS (
    SELECT in_corpus, label, method, journal_id, record_id,
           unnest(words) AS word, unnest(words[2:]) AS next_word
    FROM cleaned
),
human_words AS (FROM occurrences WHERE in_corpus AND label = 'human'),
human_texts AS (FROM cleaned WHERE in_corpus AND label = 'human'),
distinct_messages AS (
    SELECT DISTINCT ON (message_id) * FROM cleaned WHERE NOT in_corpus AND label = 'human'
)
