-- The last 20 distinct rejected report rows in (dataset_id, index) order.
SELECT * FROM (
  SELECT * FROM (SELECT DISTINCT * FROM prior_report WHERE eval = false)
  ORDER BY dataset_id DESC, "index" DESC LIMIT 20
) ORDER BY dataset_id, "index"
