-- Line counts, status, language check and byte-order mark per manifest row.
WITH c AS (
  SELECT file_path, count(*) AS n, bool_or(line_no = 0 AND starts_with(line, chr(65279))) AS bom
  FROM corpus_lines GROUP BY file_path
)
SELECT m.dataset_id,
       COALESCE(s.n, 0) AS src_lines, COALESCE(t.n, 0) AS tgt_lines,
       CASE WHEN COALESCE(s.n, 0) = 0 OR COALESCE(t.n, 0) = 0 THEN 'missing'
            WHEN s.n <> t.n THEN 'unequal' ELSE 'ok' END AS status,
       lower(m.src_lang) IN ('en', 'es', 'pt', 'fr', 'de') AND lower(m.tgt_lang) IN ('en', 'es', 'pt', 'fr', 'de') AS lang_ok,
       COALESCE(s.bom, false) OR COALESCE(t.bom, false) AS bom
FROM corpus_manifest m
LEFT JOIN c s ON s.file_path = m.path || m.src_file
LEFT JOIN c t ON t.file_path = m.path || m.tgt_file
