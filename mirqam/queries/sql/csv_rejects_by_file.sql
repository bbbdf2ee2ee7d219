-- Per archived CSV export, how many records load and how many are rejected for each reason.
WITH {{with_csv_records}}
SELECT file_id, file_name,
       count(*) FILTER (outcome = 'valid') AS valid,
       count(*) FILTER (outcome = 'wrong_cell_count') AS wrong_cell_count,
       count(*) FILTER (outcome = 'bad_id') AS bad_id
FROM csv_exports LEFT JOIN csv_records USING (file_id)
GROUP BY file_id, file_name
