-- Ten equal-width bins of lang_identify_prob1 from its minimum to its maximum.
WITH v AS (SELECT CAST(lang_identify_prob1 AS DOUBLE) AS v FROM prior_report WHERE lang_identify_prob1 IS NOT NULL),
r AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM v
),
b AS (SELECT CAST(range AS INTEGER) + 1 AS bin FROM range(10)),
e AS (
  SELECT bin, lo + (bin - 1) * (hi - lo) / 10 AS lower,
         CASE WHEN bin = 10 THEN hi ELSE lo + bin * (hi - lo) / 10 END AS upper
  FROM b, r
),
c AS (
  SELECT LEAST(CAST(floor((v - lo) / ((hi - lo) / 10)) AS INTEGER), 9) + 1 AS bin, count(*) AS n
  FROM v, r GROUP BY 1
)
SELECT e.bin, e.lower, e.upper, COALESCE(c.n, 0) AS count FROM e LEFT JOIN c USING (bin)
