-- Handset brand bucketed against the allow-list (exact, case-sensitive match).
SELECT mbl_no, term_brand,
       CASE WHEN term_brand IS NULL THEN '未知品牌'
            WHEN term_brand IN (SELECT brand FROM brand_allow) THEN term_brand
            ELSE '小品牌' END AS brand
FROM subscriber_snapshot
