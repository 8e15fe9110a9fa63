-- The rows of each event date by the number of days they took to arrive.
-- uses: parsed_log
SELECT *, sum(row_count) OVER (PARTITION BY event_date ORDER BY delay_days)
          / sum(row_count) OVER (PARTITION BY event_date) AS arrived_share
FROM (
    SELECT date AS event_date,
           (make_timestamp(epoch_us(received_at))::DATE - date)::INTEGER AS delay_days,
           count(*) AS row_count
    FROM parsed_log
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
