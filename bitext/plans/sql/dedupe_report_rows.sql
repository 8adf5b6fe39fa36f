-- Report rows unique on (dataset_id, index) once fully equal rows collapse.
WITH d AS (SELECT DISTINCT * FROM prior_report),
k AS (SELECT dataset_id, "index" FROM d GROUP BY dataset_id, "index" HAVING count(*) = 1)
SELECT d.* FROM d JOIN k USING (dataset_id, "index")
