-- Identified members by registration month and month of their first identified purchase.
WITH first AS (
    SELECT member_id, min(sale_date) AS first_purchase_on
    FROM fact_sales
    WHERE member_id <> 0 AND sale_date IS NOT NULL
    GROUP BY member_id
),
c AS (
    SELECT date_trunc('month', m.registered_on)::DATE AS registration_month,
           date_trunc('month', f.first_purchase_on)::DATE AS first_purchase_month,
           count(*)::BIGINT AS members
    FROM dim_customers m LEFT JOIN first f ON m.member_id = f.member_id
    WHERE m.member_id <> 0
    GROUP BY ALL
)
SELECT registration_month, first_purchase_month,
       ((year(first_purchase_month) - year(registration_month)) * 12
        + month(first_purchase_month) - month(registration_month))::INTEGER AS months_to_first_purchase,
       members,
       (sum(members) OVER (PARTITION BY registration_month))::BIGINT AS cohort_members,
       round(members / sum(members) OVER (PARTITION BY registration_month), 6) AS cohort_share
FROM c
