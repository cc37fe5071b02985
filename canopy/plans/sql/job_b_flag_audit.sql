-- Rows per raw flag value and the label it maps to.
SELECT flag, CASE WHEN flag > 0 THEN 0 WHEN flag = 0 THEN 1 END AS newflag, CAST(count(*) AS BIGINT) AS n_rows
FROM subscriber_flags GROUP BY flag
