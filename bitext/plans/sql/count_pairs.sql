-- Rows and accepted rows per corpus, plus a total row.
SELECT dataset_id, count(*) AS "rows", count(*) FILTER (WHERE eval) AS accepted
FROM prior_report GROUP BY dataset_id
UNION ALL
SELECT NULL, count(*), count(*) FILTER (WHERE eval) FROM prior_report
