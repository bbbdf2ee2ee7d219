-- The totals of the well-formed subtotals in ``count_lines``, also written as text.
WITH parsed AS (
    SELECT regexp_extract(
               regexp_replace(line, '^[\t-\r\x1C-\x1F\x{85}\pZ]+', ''),
               '^([^\t]+)\t[\t-\r\x1C-\x1F\x{85}\pZ]*([+-]?[0-9]+)[\t-\r\x1C-\x1F\x{85}\pZ]*$',
               ['word', 'digits']
           ) AS parts,
           try_cast(parts['digits'] AS BIGINT) AS subtotal
    FROM count_lines
)
SELECT parts['word'] AS word, sum(subtotal)::BIGINT AS count
FROM parsed
WHERE subtotal IS NOT NULL
GROUP BY parts['word']
