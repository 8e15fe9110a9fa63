-- Activity in the halves of the 28-day series, and its slope.
-- uses: series_days, timeline
SELECT actor_account_id,
       (sum(activity) FILTER (rn <= 14))::BIGINT AS early_events,
       (sum(activity) FILTER (rn > 14))::BIGINT AS late_events,
       round(regr_slope(activity, rn), 6) + 0 AS slope
FROM (
    SELECT actor_account_id, rn, count(DISTINCT seq) AS activity
    FROM series_days
    LEFT JOIN timeline USING (actor_account_id, date)
    WHERE actor_account_id IS NOT NULL
    GROUP BY actor_account_id, rn
)
GROUP BY actor_account_id
