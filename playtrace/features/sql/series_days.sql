-- The 28 days before each account's last active day, with the nearest active ones among them.
-- uses: game_events, daily_event_counts
SELECT g.actor_account_id, g.date, g.rn, d.date IS NULL AS null_row,
       max(d.date) OVER (PARTITION BY g.actor_account_id ORDER BY g.rn) AS active_before,
       min(d.date) OVER (PARTITION BY g.actor_account_id ORDER BY g.rn DESC) AS active_after
FROM (
    SELECT actor_account_id, rn::INTEGER AS rn, last_date - (29 - rn)::INTEGER AS date
    FROM (
        SELECT actor_account_id, max(date) AS last_date, unnest(range(1, 29)) AS rn
        FROM game_events
        WHERE date IS NOT NULL
        GROUP BY actor_account_id
    )
) g
LEFT JOIN daily_event_counts d ON d.actor_account_id = g.actor_account_id AND d.date = g.date
