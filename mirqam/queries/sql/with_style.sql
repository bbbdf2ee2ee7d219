{{with_texts}},
tagged AS (
    SELECT *,
           list_transform(raw_words, lambda word: {
               'word': word,
               'is_noun': regexp_matches(
                   word, '^(ال|بال|كال|فال|لل)|(ة|ات|ين|ون|[\x{064B}-\x{064D}])$'
               ),
               'is_verb': regexp_matches(word, '^(سي|ست|سن|سأ|يت|يست)|(وا|تم|نا|ت)$'),
               'vowels': len(regexp_extract_all(word, '[آؤإئاوىي]'))
           }) AS tags,
           string_split(text, chr(1611)) AS between_fathatans
    FROM texts
),
-- The six measures of each text that has a word, side by side and as one row per measure.
style AS (
    SELECT in_corpus, label, method, record_id, message_id, edited_at,
           len(regexp_extract_all(text, '[\x{0621}-\x{064A}]')) / length(text)
               AS f2_letters_chars_ratio,
           list_avg([greatest(tag.vowels, 1) FOR tag IN tags]) AS f23_avg_syllables,
           floor(len([1 FOR tag IN tags IF tag.is_noun]) / 10) AS f44_proper_nouns,
           len(list_filter(
               list_zip(between_fathatans, between_fathatans[2:]),
               lambda sides: regexp_matches(sides[1], '[\pL\pN_]$')
                   AND regexp_matches(sides[2], '^[\pL\pN_]')
           ))::DOUBLE AS f65_accusatives,
           len([1 FOR tag IN tags IF tag.is_noun OR tag.is_verb]) / len(tags)
               AS f86_lexical_density,
           list_sum([tag.is_noun::INT - tag.is_verb::INT FOR tag IN tags]) / len(tags) * 100 + 50
               AS f107_formality_score
    FROM tagged
    WHERE len(tags) > 0
),
style_values AS (UNPIVOT style ON COLUMNS('^f[0-9]') INTO NAME feature VALUE value)
