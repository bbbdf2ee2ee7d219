-- The frequencies of the uncleaned words of ``text_lines``, also written as text.
SELECT word, count(*) AS count
FROM (
    SELECT unnest(regexp_split_to_array(line, '[\t-\r\x1C-\x1F\x{85}\pZ]')) AS word FROM text_lines
)
WHERE word <> ''
GROUP BY word
