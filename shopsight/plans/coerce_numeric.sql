-- Total charges cast per value; text that is not a number becomes NULL.
WITH t AS (SELECT customer_id, regexp_replace(total_charges, '^\s+|\s+$', '', 'g') AS v
           FROM telco_customers)
SELECT customer_id,
       CASE WHEN regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(v AS DOUBLE) END AS total_charges
FROM t
