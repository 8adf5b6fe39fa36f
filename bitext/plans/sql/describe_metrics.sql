-- Summary statistics with linearly interpolated percentiles per metric.
WITH v AS (
  UNPIVOT (SELECT CAST(lang_identify_prob1 AS DOUBLE) AS lang_identify_prob1,
                  CAST(lang_identify_prob2 AS DOUBLE) AS lang_identify_prob2,
                  CAST(length_clash_diff_ratio AS DOUBLE) AS length_clash_diff_ratio,
                  CAST(number_clash_similarity AS DOUBLE) AS number_clash_similarity,
                  CAST(len_text1 AS DOUBLE) AS len_text1,
                  CAST(len_text2 AS DOUBLE) AS len_text2
           FROM prior_report)
  ON lang_identify_prob1, lang_identify_prob2, length_clash_diff_ratio, number_clash_similarity, len_text1, len_text2
  INTO NAME metric VALUE value
)
SELECT m.metric, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, max(value) AS max,
       quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.10) AS p10,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.50) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.90) AS p90,
       quantile_cont(value, 0.99) AS p99
FROM (VALUES ('lang_identify_prob1'), ('lang_identify_prob2'), ('length_clash_diff_ratio'),
             ('number_clash_similarity'), ('len_text1'), ('len_text2')) AS m(metric)
LEFT JOIN v ON v.metric = m.metric
GROUP BY m.metric
