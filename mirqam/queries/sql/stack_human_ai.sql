-- The corpus as a long table of texts labelled ``human`` or ``ai``.
SELECT record_id, original_abstract AS text, method, 'human' AS label FROM abstracts
UNION ALL
SELECT record_id, generated_abstract, method, 'ai' FROM abstracts
