-- Distinct report rows with source-language confidence below 0.2, with raw lines.
WITH r AS (SELECT DISTINCT * FROM prior_report WHERE lang_identify_prob1 < 0.2)
SELECT r.dataset_id, r."index", r.lang_identify_prob1, s.line AS src_line, t.line AS tgt_line
FROM r
LEFT JOIN corpus_lines s ON s.file_path = r.path || r.src_file AND s.line_no = r."index"
LEFT JOIN corpus_lines t ON t.file_path = r.path || r.tgt_file AND t.line_no = r."index"
