-- Each account's active dates, ranked from the latest.
-- uses: game_events
SELECT DISTINCT actor_account_id, date AS distinct_date,
       (dense_rank() OVER (PARTITION BY actor_account_id ORDER BY date DESC NULLS LAST))::INTEGER
           AS rank_number
FROM game_events
WHERE actor_account_id IS NOT NULL
