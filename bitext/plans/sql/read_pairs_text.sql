-- Export lines parsed into pairs; header, empty and unparsable lines left out.
WITH l AS (
  SELECT line, strpos(line, '<METADATA>') AS m FROM export_lines
  WHERE line <> '' AND line <> 'dataset_id<SEP>index<SEP>text1<SEP>text2'
),
p AS (
  SELECT substr(line, 1, m - 1) AS k, substr(line, m + 10) AS t FROM l WHERE m > 0
),
q AS (
  SELECT k, t, strpos(k, '<SEP>') AS ks, strpos(t, '<SEP>') AS ts FROM p
)
SELECT substr(k, 1, ks - 1) AS dataset_id, CAST(substr(k, ks + 5) AS BIGINT) AS "index",
       substr(t, 1, ts - 1) AS text1, substr(t, ts + 5) AS text2
FROM q
WHERE ks > 0 AND ts > 0 AND regexp_full_match(substr(k, ks + 5), '[0-9]+')
  AND try_cast(substr(k, ks + 5) AS BIGINT) IS NOT NULL
