-- The accounts with exactly one of the labels '0' and '1'.
SELECT actor_account_id, min(churn_yn)::INTEGER AS churn
FROM churn_labels
WHERE churn_yn IN ('0', '1')
GROUP BY actor_account_id
HAVING count(DISTINCT churn_yn) = 1
