-- Every line with LF, CR and tab turned into spaces.
SELECT file_path, line_no, replace(replace(replace(line, chr(10), ' '), chr(13), ' '), chr(9), ' ') AS value
FROM corpus_lines
