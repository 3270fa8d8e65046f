SELECT
    customer_id, region, loyalty_tier, rfm_combined,
    CASE
        WHEN rfm_combined SIMILAR TO '[45][45][45]' THEN 'Champions'
        WHEN rfm_combined SIMILAR TO '[3-5][3-5][3-5]' THEN 'Loyal Customers'
        WHEN rfm_combined SIMILAR TO '[45][12].' THEN 'Recent Customers'
        WHEN rfm_combined SIMILAR TO '[3-5][2-5][2-5]' THEN 'Potential Loyalists'
        WHEN rfm_combined SIMILAR TO '3[12].' THEN 'Promising'
        WHEN rfm_combined SIMILAR TO '[12][3-5][3-5]' THEN 'At Risk (High Value)'
        WHEN rfm_combined SIMILAR TO '[12][2-5].' THEN 'Customers Needing Attention'
        WHEN rfm_combined SIMILAR TO '[12][12][12]' THEN 'Hibernating'
        ELSE 'Lost / Inactive'
    END AS customer_segment
FROM rfm_scores
JOIN dim_customer USING (customer_id)
