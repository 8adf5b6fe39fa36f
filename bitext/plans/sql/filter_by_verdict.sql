-- Accepted report rows, all columns.
SELECT * FROM prior_report WHERE eval
