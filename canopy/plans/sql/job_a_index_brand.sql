-- Brand buckets numbered by descending row count, ties in code-point order.
WITH c AS (SELECT CASE WHEN term_brand IS NULL THEN '未知品牌' WHEN term_brand IN (SELECT brand FROM brand_allow) THEN term_brand ELSE '小品牌' END AS brand, count(*) AS n_rows FROM subscriber_snapshot GROUP BY 1)
SELECT brand, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(row_number() OVER (ORDER BY n_rows DESC, brand) - 1 AS DOUBLE) AS brand_index
FROM c
