-- Raw source and target lines behind every distinct report key.
WITH k AS (SELECT DISTINCT dataset_id, path, src_file, tgt_file, "index" FROM prior_report)
SELECT k.dataset_id, k."index", s.line AS src_line, t.line AS tgt_line
FROM k
LEFT JOIN corpus_lines s ON s.file_path = k.path || k.src_file AND s.line_no = k."index"
LEFT JOIN corpus_lines t ON t.file_path = k.path || k.tgt_file AND t.line_no = k."index"
