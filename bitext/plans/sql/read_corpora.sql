-- The raw pair table: source and target lines of each corpus matched on line number.
SELECT m.dataset_id, m.path, m.src_file, m.tgt_file, s.line_no AS "index",
       s.line AS text1, t.line AS text2, m.src_lang AS expected_lang1, m.tgt_lang AS expected_lang2
FROM corpus_manifest m
JOIN corpus_lines s ON s.file_path = m.path || m.src_file
JOIN corpus_lines t ON t.file_path = m.path || m.tgt_file AND t.line_no = s.line_no
