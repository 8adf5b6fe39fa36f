-- Share of rows with source-language confidence below 0.2, per corpus and overall.
WITH g AS (
  SELECT dataset_id, count(*) FILTER (WHERE lang_identify_prob1 < 0.2) AS beyond, count(*) AS "rows"
  FROM prior_report GROUP BY dataset_id
  UNION ALL
  SELECT NULL, count(*) FILTER (WHERE lang_identify_prob1 < 0.2), count(*) FROM prior_report
)
SELECT dataset_id, beyond, "rows", CASE WHEN "rows" > 0 THEN beyond / "rows" END AS share FROM g
