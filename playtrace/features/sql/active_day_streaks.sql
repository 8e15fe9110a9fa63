-- Each account's runs of consecutive active days.
-- uses: timeline
WITH days AS (
    SELECT actor_account_id, date,
           date - (row_number() OVER (PARTITION BY actor_account_id ORDER BY date))::INTEGER AS run
    FROM (SELECT DISTINCT actor_account_id, date FROM timeline)
), streaks AS (
    SELECT actor_account_id, run, count(*)::INTEGER AS length,
           min(date) - lag(max(date)) OVER (PARTITION BY actor_account_id ORDER BY run) - 1 AS idle
    FROM days
    GROUP BY actor_account_id, run
)
SELECT actor_account_id, count(*)::INTEGER AS streak_count, max(length) AS longest_streak,
       arg_max(length, run) AS final_streak, coalesce(max(idle), 0)::INTEGER AS longest_break
FROM streaks
GROUP BY actor_account_id
