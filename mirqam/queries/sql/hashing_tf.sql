-- The hashed term counts of the uncleaned texts in ``documents``, whatever their language.
WITH terms AS (
    SELECT doc_id, unnest(string_split(spaced, ' ')) AS term
    FROM (
        SELECT doc_id, rtrim(regexp_replace(lower(text), '[\t-\r]', ' ', 'g'), ' ') AS spaced
        FROM documents
    )
    WHERE spaced <> ''
),
{{with_buckets}}
SELECT doc_id, bucket, count(*)::INT AS tf FROM hashed GROUP BY doc_id, bucket
