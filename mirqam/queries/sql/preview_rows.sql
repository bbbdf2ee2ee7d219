-- The three records with the lowest ids, long cells shortened to 40 characters.
SELECT record_id, journal_id,
       regexp_replace(COLUMNS('.*_abstract|method'), '(?s)^(.{37}).{4,}$', '\1...') AS '\0'
FROM abstracts
ORDER BY record_id
LIMIT 3
