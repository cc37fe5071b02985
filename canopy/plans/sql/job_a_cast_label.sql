-- Text label parsed to int: trimmed, sign + digits + optional fraction, truncated.
SELECT mbl_no, label AS label_text, CASE WHEN regexp_full_match(trim(label), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(label), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS label
FROM subscriber_snapshot
