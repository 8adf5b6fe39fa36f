-- Pair language score of every report row.
SELECT dataset_id, "index", lang_identify_prob1 * lang_identify_prob2 AS lang_identify_prob
FROM prior_report
