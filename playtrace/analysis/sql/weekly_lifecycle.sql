-- New, retained, returning and lapsed accounts of each week of the log.
-- uses: timeline
WITH weeks AS (
    SELECT *, min(week) OVER (PARTITION BY actor_account_id) AS first_week
    FROM (SELECT DISTINCT actor_account_id, date_trunc('week', date)::DATE AS week FROM timeline)
), calendar AS (
    SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start FROM weeks
), moves AS (
    SELECT coalesce(now.week, before.week + 7) AS week_start, now.first_week,
           now.week IS NOT NULL AS plays, before.week IS NOT NULL AS played
    FROM weeks now
    FULL JOIN weeks before ON before.actor_account_id = now.actor_account_id AND before.week + 7 = now.week
)
SELECT week_start,
       count(*) FILTER (plays) AS active_accounts,
       count(*) FILTER (week_start = first_week) AS new_accounts,
       count(*) FILTER (plays AND played) AS retained_accounts,
       count(*) FILTER (week_start > first_week AND NOT played) AS returning_accounts,
       count(*) FILTER (NOT plays) AS lapsed_accounts
FROM calendar LEFT JOIN moves USING (week_start)
GROUP BY week_start
