-- Daily, weekly and 28-day active accounts, and newcomers.
-- uses: timeline
WITH days AS (
    SELECT DISTINCT actor_account_id, date, min(date) OVER (PARTITION BY actor_account_id) AS first_date
    FROM timeline
)
SELECT c.date,
       count(DISTINCT actor_account_id) FILTER (d.date = c.date) AS daily_accounts,
       count(DISTINCT actor_account_id) FILTER (d.date >= c.date - 6) AS weekly_accounts,
       count(DISTINCT actor_account_id) AS monthly_accounts,
       count(DISTINCT actor_account_id) FILTER (first_date = c.date) AS new_accounts
FROM (SELECT DISTINCT date FROM days) c
JOIN days d ON d.date BETWEEN c.date - 27 AND c.date
GROUP BY c.date
