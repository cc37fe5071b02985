-- Rows per distinct raw label text and the integer it becomes.
SELECT label AS label_text, CASE WHEN regexp_full_match(trim(label), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(label), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS label, CAST(count(*) AS BIGINT) AS n_rows,
       coalesce((CASE WHEN regexp_full_match(trim(label), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(label), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IN (0, 1), false) AS is_class
FROM subscriber_snapshot GROUP BY label
