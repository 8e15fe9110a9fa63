-- How each account's labels fit the log.
-- uses: game_events
SELECT actor_account_id, coalesce(n_events, 0) AS event_count, coalesce(n_labels, 0) AS label_rows,
       CASE WHEN n_labels IS NULL THEN 'unlabelled'
            WHEN n_events IS NULL THEN 'no_events'
            WHEN variants > 1 THEN 'conflicting'
            WHEN n_labels > 1 THEN 'repeated'
            WHEN churn_yn IS NULL OR churn_yn NOT IN ('0', '1') THEN 'invalid'
            ELSE 'ok' END AS status
FROM (SELECT actor_account_id, count(*) AS n_events FROM game_events GROUP BY ALL)
FULL JOIN (
    SELECT actor_account_id, count(*) AS n_labels,
           count(DISTINCT (churn_yn, survival_time)) AS variants, min(churn_yn) AS churn_yn
    FROM churn_labels
    GROUP BY ALL
) USING (actor_account_id)
WHERE actor_account_id IS NOT NULL
