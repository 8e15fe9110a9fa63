-- The events with an account and a readable time.
-- uses: game_events
SELECT * FROM game_events WHERE actor_account_id IS NOT NULL AND ts IS NOT NULL
