-- Per corpus, the accepted report row with the smallest index and its raw lines.
WITH a AS (SELECT * FROM prior_report WHERE eval),
f AS (
  SELECT dataset_id, arg_min(path, "index") AS path, arg_min(src_file, "index") AS src_file,
         arg_min(tgt_file, "index") AS tgt_file, min("index") AS "index"
  FROM a GROUP BY dataset_id
)
SELECT f.dataset_id, f."index", s.line AS src_line, t.line AS tgt_line
FROM f
LEFT JOIN corpus_lines s ON s.file_path = f.path || f.src_file AND s.line_no = f."index"
LEFT JOIN corpus_lines t ON t.file_path = f.path || f.tgt_file AND t.line_no = f."index"
