-- Rows kept by the keyed 30% sample.
SELECT mbl_no, CASE WHEN regexp_full_match(trim(label), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(label), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS label FROM subscriber_snapshot WHERE CAST('0x' || substr(md5('sample:888888:' || mbl_no), 1, 8) AS BIGINT) / 4294967296.0 < 0.3
