-- Active days and months per account.
-- uses: game_events
SELECT actor_account_id, count(DISTINCT date) AS frequency_days,
       count(DISTINCT strftime(date, '%Y-%m')) AS frequency_months
FROM game_events
GROUP BY actor_account_id
