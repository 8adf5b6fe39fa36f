-- The last 20 distinct rejected report rows with their raw lines.
WITH r AS (
  SELECT * FROM (SELECT DISTINCT * FROM prior_report WHERE eval = false)
  ORDER BY dataset_id DESC, "index" DESC LIMIT 20
)
SELECT r.dataset_id, r."index", s.line AS src_line, t.line AS tgt_line
FROM r
LEFT JOIN corpus_lines s ON s.file_path = r.path || r.src_file AND s.line_no = r."index"
LEFT JOIN corpus_lines t ON t.file_path = r.path || r.tgt_file AND t.line_no = r."index"
