-- Per corpus: rows whose source is longer than 200 characters, and their share.
SELECT dataset_id, count(*) AS "rows", count(*) FILTER (WHERE len_text1 > 200) AS long,
       count(*) FILTER (WHERE len_text1 > 200) / count(*) AS share
FROM prior_report GROUP BY dataset_id
