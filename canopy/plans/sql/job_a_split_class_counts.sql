-- Rows per split side and integer label, before rebalancing.
SELECT CAST('0x' || substr(md5('split:888888:' || mbl_no), 1, 8) AS BIGINT) / 4294967296.0 >= 0.8 AS is_test, CASE WHEN regexp_full_match(trim(label), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(label), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS label, CAST(count(*) AS BIGINT) AS n_rows
FROM subscriber_snapshot GROUP BY ALL
