-- Lean report of the accepted rows.
SELECT dataset_id, path, src_file, tgt_file, "index", eval, len_text1, len_text2,
       lang_identify_prob1 * lang_identify_prob2 AS lang_identify_prob
FROM prior_report
WHERE eval
