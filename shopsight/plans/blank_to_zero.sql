-- Total charges as numbers; exactly one space counts as zero.
SELECT customer_id,
       CASE WHEN total_charges = ' ' THEN 0.0 ELSE CAST(total_charges AS DOUBLE) END AS total_charges
FROM telco_customers
