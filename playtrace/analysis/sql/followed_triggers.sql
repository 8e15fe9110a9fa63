-- Each distinct bad event with the time until the account's next leave.
-- uses: timeline, followed_moments
SELECT DISTINCT actor_account_id, kind, ts, micros_to_leave, followed
FROM timeline
JOIN followed_moments USING (actor_account_id, ts)
WHERE kind IS NOT NULL
