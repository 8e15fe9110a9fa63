-- The accounts with exactly one usable survival time.
SELECT actor_account_id,
       rtrim(min(survival_time), '+')::BIGINT AS days,
       min(survival_time) LIKE '%+' AS censored
FROM churn_labels
WHERE regexp_full_match(survival_time, '\d+\+?')
GROUP BY actor_account_id
HAVING count(DISTINCT survival_time) = 1
