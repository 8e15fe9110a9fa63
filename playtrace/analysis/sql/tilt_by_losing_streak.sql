-- The share of duels that a leave follows, by the number of losses in a row.
-- uses: timeline, followed_moments
WITH duels AS (
    SELECT actor_account_id, ts, bool_or(code IS NOT DISTINCT FROM 2) AS lost
    FROM timeline
    WHERE logname_en IN ('DuelEnd(PC)', 'DuelEnd(Team)')
    GROUP BY actor_account_id, ts
), runs AS (
    SELECT *, count(*) FILTER (NOT lost) OVER (PARTITION BY actor_account_id ORDER BY ts) AS run
    FROM duels
), streaks AS (
    SELECT *, count(*) FILTER (lost) OVER (PARTITION BY actor_account_id, run ORDER BY ts) AS streak
    FROM runs
)
SELECT streak, count(*) AS duel_count, count(*) FILTER (followed) AS followed_count,
       followed_count / duel_count AS leave_rate
FROM streaks
JOIN followed_moments USING (actor_account_id, ts)
GROUP BY streak
