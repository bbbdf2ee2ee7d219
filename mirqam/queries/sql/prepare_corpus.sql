-- Each record's human text without diacritics and fully cleaned, from the stored table.
WITH {{with_words}}
SELECT record_id, method, normalized AS normalized_abstract,
       array_to_string(words, ' ') AS fully_cleaned_abstract
FROM human_texts
