-- Ever tilting against churn, for each trigger kind.
-- uses: tilt_counts, known_churn, trigger_kinds
WITH accounts AS (
    SELECT churn,
           unnest(['die', 'broke_item', 'lost_duel_pc', 'lost_duel_team']) AS kind,
           unnest([count_die_tilt, count_broke_item_tilt, lost_duel_pc_tilt, lost_duel_team_tilt]) AS n
    FROM tilt_counts
    JOIN known_churn USING (actor_account_id)
), cells AS (
    SELECT kind,
           count(*) FILTER (n > 0 AND churn = 1) AS a, count(*) FILTER (n > 0 AND churn = 0) AS b,
           count(*) FILTER (n = 0 AND churn = 1) AS c, count(*) FILTER (n = 0 AND churn = 0) AS d
    FROM trigger_kinds
    LEFT JOIN accounts USING (kind)
    GROUP BY kind
)
SELECT kind, a + b AS tilted_accounts, a AS tilted_churners, c + d AS calm_accounts, c AS calm_churners,
       (a / nullif(a + b, 0)) / nullif(c / nullif(c + d, 0), 0) AS risk_ratio,
       (a + b + c + d) * pow(a * d - b * c, 2)
           / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0) AS chi_square
FROM cells
