-- Rebalanced training rows per class.
SELECT newflag, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT CASE WHEN flag > 0 THEN 0 WHEN flag = 0 THEN 1 END AS newflag, CAST('0x' || substr(md5('split:888888:' || mbl_no), 1, 8) AS BIGINT) / 4294967296.0 AS us, CAST('0x' || substr(md5('sample:888888:' || mbl_no), 1, 8) AS BIGINT) / 4294967296.0 AS uk FROM subscriber_flags) t
WHERE us < 0.8 AND (newflag = 0 OR (newflag = 1 AND uk < 0.02))
GROUP BY newflag
