-- Route each question by lower-cased keyword substrings: both lists -> 'both',
-- churn only -> 'churn', otherwise 'super'; a NULL question has no route.
SELECT question_id,
       CASE WHEN question IS NULL THEN NULL
            WHEN (contains(lower(question), 'sales') OR contains(lower(question), 'profit') OR contains(lower(question), 'discount') OR contains(lower(question), 'category') OR contains(lower(question), 'segment') OR contains(lower(question), 'shipment') OR contains(lower(question), 'ship') OR contains(lower(question), 'region') OR contains(lower(question), 'superstore') OR contains(lower(question), 'customer segment') OR contains(lower(question), 'order')) AND (contains(lower(question), 'churn') OR contains(lower(question), 'contract') OR contains(lower(question), 'tenure') OR contains(lower(question), 'monthly charges') OR contains(lower(question), 'payment method') OR contains(lower(question), 'telco') OR contains(lower(question), 'phone') OR contains(lower(question), 'internet service')) THEN 'both'
            WHEN (contains(lower(question), 'churn') OR contains(lower(question), 'contract') OR contains(lower(question), 'tenure') OR contains(lower(question), 'monthly charges') OR contains(lower(question), 'payment method') OR contains(lower(question), 'telco') OR contains(lower(question), 'phone') OR contains(lower(question), 'internet service')) THEN 'churn'
            ELSE 'super' END AS route
FROM analyst_questions
