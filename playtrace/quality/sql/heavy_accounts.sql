-- The accounts with at least 0.2% of the attributed log rows.
SELECT actor_account_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM action_log
WHERE actor_account_id IS NOT NULL
GROUP BY actor_account_id
QUALIFY estimated_rows * 500 >= total_rows
