-- The table into which every incoming row was copied exactly once.
SELECT * FROM incoming_abstracts
