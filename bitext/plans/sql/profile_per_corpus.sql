-- Per corpus: rows, accepted rows, acceptance rate and metric medians.
SELECT dataset_id, count(*) AS "rows", count(*) FILTER (WHERE eval) AS accepted,
       count(*) FILTER (WHERE eval) / count(*) AS accept_rate,
       quantile_cont(lang_identify_prob1, 0.5) AS median_prob1,
       quantile_cont(lang_identify_prob2, 0.5) AS median_prob2,
       quantile_cont(length_clash_diff_ratio, 0.5) AS median_ratio,
       quantile_cont(number_clash_similarity, 0.5) AS median_similarity,
       quantile_cont(CAST(len_text1 AS DOUBLE), 0.5) AS median_len1
FROM prior_report GROUP BY dataset_id
