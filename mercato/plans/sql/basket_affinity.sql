-- Pairs of subcategories in the baskets of a member and day.
WITH b AS (
    SELECT DISTINCT f.member_id, f.sale_date, p.subcategory AS item
    FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
    WHERE f.member_id <> 0 AND f.sale_date IS NOT NULL AND p.subcategory IS NOT NULL
), t AS (SELECT count(*) AS n FROM (SELECT DISTINCT member_id, sale_date FROM b)),
s AS (SELECT item, count(*) AS n FROM b GROUP BY item),
pairs AS (
    SELECT x.item AS a, y.item AS b, count(*) AS n
    FROM b x JOIN b y ON x.member_id = y.member_id AND x.sale_date = y.sale_date AND x.item < y.item
    GROUP BY ALL
)
SELECT pairs.a AS subcategory_a, pairs.b AS subcategory_b, sa.n AS baskets_a, sb.n AS baskets_b, pairs.n AS baskets_both,
       pairs.n::DOUBLE / t.n AS support, pairs.n::DOUBLE * t.n / (sa.n::DOUBLE * sb.n) AS lift
FROM pairs, t, s sa, s sb WHERE sa.item = pairs.a AND sb.item = pairs.b
