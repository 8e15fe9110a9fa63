-- Each account's distribution of actions.
-- uses: game_events
SELECT actor_account_id, logname_en, count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY actor_account_id) AS share,
       (row_number() OVER (PARTITION BY actor_account_id ORDER BY count(*) DESC, logname_en))::INTEGER
           AS position
FROM game_events
WHERE actor_account_id IS NOT NULL
GROUP BY actor_account_id, logname_en
