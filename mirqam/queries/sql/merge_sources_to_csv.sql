-- The three deliveries, tagged with their method, written as one CSV corpus and read back.
SELECT paper_id, journal_id, nullif(title, '') AS title,
       nullif(original_abstract, '') AS original_abstract,
       nullif(generated_abstract, '') AS generated_abstract, method
FROM (
    SELECT *, 'polishing' AS method FROM source_polishing
    UNION ALL BY NAME SELECT *, 'title' AS method FROM source_title
    UNION ALL BY NAME SELECT *, 'content' AS method FROM source_content
)
