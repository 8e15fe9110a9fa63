-- How often the loser of a team duel leaves at once, by how many fellow losers do.
-- uses: timeline, followed_moments
WITH losers AS (
    SELECT link_id, actor_account_id, bool_or(followed) AS followed
    FROM timeline
    JOIN followed_moments USING (actor_account_id, ts)
    WHERE kind = 'lost_duel_team' AND link_id IS NOT NULL
    GROUP BY link_id, actor_account_id
)
SELECT teammates, teammates_leaving, count(*) AS defeat_count,
       count(*) FILTER (followed) AS followed_count, followed_count / defeat_count AS leave_rate
FROM (
    SELECT followed,
           count(*) OVER team - 1 AS teammates,
           count(*) FILTER (followed) OVER team - followed::INTEGER AS teammates_leaving
    FROM losers
    WINDOW team AS (PARTITION BY link_id)
)
GROUP BY teammates, teammates_leaving
