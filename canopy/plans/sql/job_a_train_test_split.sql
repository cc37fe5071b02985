-- Keyed split per subscriber: test when u(split) >= 0.8.
SELECT mbl_no, CAST('0x' || substr(md5('split:888888:' || mbl_no), 1, 8) AS BIGINT) / 4294967296.0 AS u, CAST('0x' || substr(md5('split:888888:' || mbl_no), 1, 8) AS BIGINT) / 4294967296.0 >= 0.8 AS is_test
FROM (SELECT DISTINCT mbl_no FROM subscriber_snapshot) k
