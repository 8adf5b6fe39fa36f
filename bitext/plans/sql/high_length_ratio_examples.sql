-- Keys whose length ratio exceeds 2.7, with raw lines.
WITH r AS (
  SELECT dataset_id, path, src_file, tgt_file, "index", max(length_clash_diff_ratio) AS length_clash_diff_ratio
  FROM prior_report WHERE length_clash_diff_ratio > 2.7
  GROUP BY dataset_id, path, src_file, tgt_file, "index"
)
SELECT r.dataset_id, r."index", r.length_clash_diff_ratio, s.line AS src_line, t.line AS tgt_line
FROM r
LEFT JOIN corpus_lines s ON s.file_path = r.path || r.src_file AND s.line_no = r."index"
LEFT JOIN corpus_lines t ON t.file_path = r.path || r.tgt_file AND t.line_no = r."index"
