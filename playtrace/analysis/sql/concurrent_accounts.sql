-- The most and the mean number of accounts signed in at once, in each hour from the first visit to the last.
-- uses: steps
WITH visits AS (
    SELECT ts AS signed_in, lead(ts) OVER in_order AS signed_out
    FROM steps
    WHERE logname_en IN ('SignIn', 'LeaveWorld')
    WINDOW in_order AS (PARTITION BY actor_account_id ORDER BY step)
    QUALIFY logname_en = 'SignIn' AND lead(logname_en) OVER in_order = 'LeaveWorld'
), stays AS (
    SELECT * FROM visits WHERE signed_in < signed_out
), hours AS (
    SELECT unnest(range(date_trunc('hour', min(signed_in)), max(signed_out), INTERVAL 1 HOUR)) AS hour_start
    FROM stays
), parts AS (
    SELECT hour_start, greatest(signed_in, hour_start) AS since,
           least(signed_out, hour_start + INTERVAL 1 HOUR) AS until
    FROM hours JOIN stays ON signed_in < hour_start + INTERVAL 1 HOUR AND signed_out > hour_start
), levels AS (
    SELECT *, (
        SELECT count(*) FROM parts other
        WHERE other.hour_start = one.hour_start AND other.since <= one.since AND other.until > one.since
    ) AS accounts
    FROM parts one
)
SELECT hour_start, coalesce(max(accounts), 0) AS peak_accounts,
       coalesce(sum(epoch_us(until) - epoch_us(since)), 0) / 3600e6 AS mean_accounts
FROM hours LEFT JOIN levels USING (hour_start)
GROUP BY hour_start
