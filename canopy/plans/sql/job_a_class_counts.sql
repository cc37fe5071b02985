-- Rebalanced training rows per class.
SELECT label, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT CASE WHEN regexp_full_match(trim(label), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(label), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS label, CAST('0x' || substr(md5('split:888888:' || mbl_no), 1, 8) AS BIGINT) / 4294967296.0 AS us, CAST('0x' || substr(md5('sample:888888:' || mbl_no), 1, 8) AS BIGINT) / 4294967296.0 AS uk FROM subscriber_snapshot) t
WHERE us < 0.8 AND (label = 1 OR (label = 0 AND uk < 0.3))
GROUP BY label
