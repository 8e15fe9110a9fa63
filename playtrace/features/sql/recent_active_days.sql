-- Each account's 28 latest active days.
-- uses: daily_event_counts
SELECT actor_account_id,
       (row_number() OVER (PARTITION BY actor_account_id ORDER BY date DESC))::INTEGER AS rank_number,
       date,
       (date - lag(date) OVER (PARTITION BY actor_account_id ORDER BY date))::INTEGER
           AS days_since_previous,
       * EXCLUDE (actor_account_id, date)
FROM daily_event_counts
QUALIFY rank_number <= 28
