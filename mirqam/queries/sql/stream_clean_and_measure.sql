-- The cleaned text and style measures of each distinct incoming message.
WITH messages AS (WITH {{with_words}} FROM distinct_messages),
measures AS (WITH {{with_style}} SELECT DISTINCT ON (message_id) * FROM style WHERE label = 'human')
SELECT message_id, messages.record_id, array_to_string(words, ' ') AS fully_cleaned_abstract,
       coalesce(f2_letters_chars_ratio, 0)::FLOAT AS f2_letters_chars_ratio,
       coalesce(f23_avg_syllables, 0)::FLOAT AS f23_avg_syllables,
       coalesce(f44_proper_nouns, 0)::INT AS f44_proper_nouns,
       coalesce(f65_accusatives, 0)::INT AS f65_accusatives,
       coalesce(f86_lexical_density, 0)::FLOAT AS f86_lexical_density,
       coalesce(f107_formality_score, 0)::FLOAT AS f107_formality_score
FROM messages LEFT JOIN measures USING (message_id)
