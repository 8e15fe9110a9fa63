-- Each date's events against the median of the seven dates before.
-- uses: game_events
WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM game_events
), compared AS (
    SELECT date, count(ts) AS event_count,
           CASE WHEN count(*) OVER week_before = 7
                THEN (median(count(ts)) OVER week_before)::BIGINT END AS baseline
    FROM calendar
    LEFT JOIN game_events USING (date)
    GROUP BY date
    WINDOW week_before AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN baseline IS NULL THEN NULL
               WHEN event_count < baseline / 2 THEN 'low'
               WHEN event_count > baseline * 2 THEN 'high'
               ELSE 'normal' END AS verdict
FROM compared
