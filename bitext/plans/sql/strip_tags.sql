-- Every line with <...> spans deleted.
SELECT file_path, line_no, regexp_replace(line, '<[^>]+>', '', 'g') AS value FROM corpus_lines
