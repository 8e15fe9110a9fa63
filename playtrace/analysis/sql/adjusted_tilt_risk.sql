-- By trigger kind, the churn risk of tilting against calm accounts with as many active days.
-- uses: churn_feature_table
WITH strata AS (
    SELECT kind, frequency_days, count(*) AS accounts,
           count(*) FILTER (tilts > 0) AS tilted,
           count(*) FILTER (tilts > 0 AND churn = 1) AS tilted_churners,
           count(*) FILTER (tilts = 0) AS calm,
           count(*) FILTER (tilts = 0 AND churn = 1) AS calm_churners
    FROM (
        SELECT churn, frequency_days,
               unnest(['die', 'broke_item', 'lost_duel_pc', 'lost_duel_team']) AS kind,
               unnest([count_die_tilt, count_broke_item_tilt, lost_duel_pc_tilt, lost_duel_team_tilt]) AS tilts
        FROM churn_feature_table
        WHERE churn IS NOT NULL
    )
    GROUP BY kind, frequency_days
)
SELECT kind, sum(tilted)::BIGINT AS tilted_accounts, sum(calm)::BIGINT AS calm_accounts,
       sum(tilted_churners) * sum(calm) / nullif(sum(calm_churners) * sum(tilted), 0) AS crude_risk_ratio,
       sum(tilted_churners * calm / accounts)
           / nullif(sum(calm_churners * tilted / accounts), 0) AS adjusted_risk_ratio
FROM strata
GROUP BY kind
