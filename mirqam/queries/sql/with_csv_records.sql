-- Every record after the header of each export, with its cells and whether it is valid.
csv_lines AS (
    SELECT file_id,
           unnest(list_filter(
               regexp_extract_all(body, '((?:"[^"]*(?:"|$)|[^"\n])*?)(?:\r?\n|$)', 1),
               lambda record: record <> ''
           )[2:]) AS record
    FROM csv_exports
),
csv_records AS (
    SELECT file_id,
           list_transform(
               regexp_extract_all(',' || record, ',((?:"[^"]*"?|[^",])*)', 1),
               lambda cell: nullif(
                   replace(regexp_replace(cell, '^"((?:[^"]|"")*)"?$', '\1'), '""', '"'), ''
               )
           ) AS cells,
           try_cast(regexp_extract(cells[1], '^[+-]?[0-9]+$') AS BIGINT) AS record_id,
           try_cast(regexp_extract(cells[2], '^[+-]?[0-9]+$') AS BIGINT) AS journal_id,
           CASE
               WHEN len(cells) <> 5 THEN 'wrong_cell_count'
               WHEN record_id IS NULL OR (journal_id IS NULL AND cells[2] IS NOT NULL) THEN 'bad_id'
               ELSE 'valid'
           END AS outcome
    FROM csv_lines
)
