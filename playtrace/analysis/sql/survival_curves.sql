-- Kaplan-Meier curves for tilting and calm accounts.
-- uses: tilt_counts, known_survival
WITH accounts AS (
    SELECT count_die_tilt + count_broke_item_tilt + lost_duel_pc_tilt + lost_duel_team_tilt > 0 AS tilted,
           days, censored
    FROM tilt_counts
    JOIN known_survival USING (actor_account_id)
)
SELECT *, product(1 - quit_count / at_risk) OVER (PARTITION BY tilted ORDER BY days) AS survival
FROM (
    SELECT tilted, days,
           (sum(count(*)) OVER (PARTITION BY tilted ORDER BY days DESC))::BIGINT AS at_risk,
           count(*) FILTER (NOT censored) AS quit_count, count(*) FILTER (censored) AS censored_count
    FROM accounts
    GROUP BY tilted, days
)
