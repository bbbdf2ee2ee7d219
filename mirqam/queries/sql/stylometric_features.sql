-- The six style measures of each record's human text, from the stored feature table.
WITH {{with_style}}
SELECT record_id,
       coalesce(f2_letters_chars_ratio, 0)::FLOAT AS f2_letters_chars_ratio,
       coalesce(f23_avg_syllables, 0)::FLOAT AS f23_avg_syllables,
       coalesce(f44_proper_nouns, 0)::INT AS f44_proper_nouns,
       coalesce(f65_accusatives, 0)::INT AS f65_accusatives,
       coalesce(f86_lexical_density, 0)::FLOAT AS f86_lexical_density,
       coalesce(f107_formality_score, 0)::FLOAT AS f107_formality_score
FROM abstracts LEFT JOIN (FROM style WHERE in_corpus AND label = 'human') USING (record_id)
