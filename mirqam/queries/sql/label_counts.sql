-- The number of human and of machine texts in the corpus, null texts included.
SELECT label, count(*) AS count
FROM (SELECT unnest(['human', 'ai']) AS label FROM abstracts)
GROUP BY label
