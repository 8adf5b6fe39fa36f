-- The first 25,000,000 raw pairs of each corpus.
SELECT m.dataset_id, s.line_no AS "index", s.line AS text1, t.line AS text2
FROM corpus_manifest m
JOIN corpus_lines s ON s.file_path = m.path || m.src_file
JOIN corpus_lines t ON t.file_path = m.path || m.tgt_file AND t.line_no = s.line_no
WHERE s.line_no < 25000000
