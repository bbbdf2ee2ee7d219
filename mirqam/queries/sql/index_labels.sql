-- The method of each incoming row as a number, by the methods' frequency in the corpus.
WITH numbering AS (
    SELECT method, row_number() OVER (ORDER BY count(*) DESC, method) - 1 AS number
    FROM abstracts
    WHERE method IS NOT NULL
    GROUP BY method
)
SELECT message_id, method, coalesce(number, (SELECT count(*) FROM numbering))::DOUBLE AS label
FROM incoming_abstracts LEFT JOIN numbering USING (method)
