-- The share of each action and result that a leave follows, and its lift.
-- uses: timeline, followed_moments
WITH occurrences AS (
    SELECT DISTINCT actor_account_id, ts, logname_en, code, followed
    FROM timeline
    JOIN followed_moments USING (actor_account_id, ts)
    WHERE logname_en != 'LeaveWorld'
)
SELECT logname_en, code, count(*) AS occurrence_count, count(*) FILTER (followed) AS followed_count,
       followed_count / occurrence_count AS leave_rate,
       leave_rate / (SELECT nullif(avg(followed::INTEGER), 0) FROM occurrences) AS lift
FROM occurrences
GROUP BY logname_en, code
