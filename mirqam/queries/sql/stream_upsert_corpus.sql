-- The cleaned corpus after all new and corrected records have arrived.
WITH {{with_words}},
{{with_current_records}}
SELECT record_id, message_id, journal_id, method,
       array_to_string(words, ' ') AS fully_cleaned_abstract
FROM current_records
