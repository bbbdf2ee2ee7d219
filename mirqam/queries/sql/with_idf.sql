{{with_buckets}},
-- Weights fitted on the rows of `terms` marked `fitted`, and every document's vector under them.
idf AS (
    SELECT *, ln((documents + 1) / (df + 1)) AS idf
    FROM (
        SELECT range::INT AS bucket,
               (SELECT count(DISTINCT document) FROM terms WHERE fitted) AS documents,
               count(DISTINCT document) AS df
        FROM range(5000) LEFT JOIN (FROM hashed WHERE fitted) AS used ON used.bucket = range
        GROUP BY range
    )
),
vectors AS (
    SELECT document, bucket, count(*) * any_value(idf.idf) AS weight
    FROM hashed JOIN idf USING (bucket)
    GROUP BY document, bucket
)
