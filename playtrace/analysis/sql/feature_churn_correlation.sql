-- Each churn feature's group means and its correlation with churn.
-- uses: churn_feature_table
SELECT feature, count(value) AS account_count,
       avg(value) FILTER (churn = 1) AS churner_mean, avg(value) FILTER (churn = 0) AS stayer_mean,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT churn) > 1 THEN corr(value, churn) END
           AS correlation
FROM (
    SELECT unnest([
        'count_die_tilt', 'count_broke_item_tilt', 'lost_duel_pc_tilt', 'lost_duel_team_tilt',
        'minutes_played', 'activity_count', 'frequency_days', 'frequency_months', 'idle_days'
    ]) AS feature
)
LEFT JOIN (
    UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (actor_account_id))::DOUBLE FROM churn_feature_table
        WHERE churn IS NOT NULL
    ) ON COLUMNS(* EXCLUDE (churn)) INTO NAME feature VALUE value
) USING (feature)
GROUP BY feature
