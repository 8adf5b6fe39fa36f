-- Quartiles, whiskers within 1.5 interquartile ranges and outlier counts per metric.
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
),
q AS (
  SELECT metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM v WHERE value IS NOT NULL GROUP BY metric
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.metric, q1, median, q3,
       min(value) FILTER (WHERE value BETWEEN lo AND hi) AS whisker_low,
       max(value) FILTER (WHERE value BETWEEN lo AND hi) AS whisker_high,
       count(*) FILTER (WHERE value < lo OR value > hi) AS outliers
FROM f JOIN v ON v.metric = f.metric AND v.value IS NOT NULL
GROUP BY f.metric, q1, median, q3
