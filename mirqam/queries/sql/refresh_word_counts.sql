-- The stored frequency table after new and corrected records, beside its earlier counts.
WITH {{with_words}},
{{with_current_records}}
SELECT word, count(*) FILTER (NOT is_current) AS previous_count,
       count(*) FILTER (is_current) AS count
FROM (
    SELECT word, false AS is_current FROM human_words
    UNION ALL SELECT unnest(words), true FROM current_records
)
GROUP BY word
HAVING bool_or(is_current)
