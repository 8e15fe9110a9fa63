-- The account ids that differ from another only in case or surrounding spaces.
SELECT actor_account_id,
       first(actor_account_id) OVER (alike ORDER BY log_rows DESC, actor_account_id) AS main_account_id,
       count(*) OVER alike AS variant_count, log_rows, label_rows
FROM (
    SELECT actor_account_id, count(*) FILTER (in_log) AS log_rows,
           count(*) FILTER (NOT in_log) AS label_rows
    FROM (
        SELECT actor_account_id, true AS in_log FROM action_log
        UNION ALL
        SELECT actor_account_id, false FROM churn_labels
    )
    WHERE actor_account_id IS NOT NULL
    GROUP BY actor_account_id
)
WINDOW alike AS (PARTITION BY lower(trim(actor_account_id, ' ')))
QUALIFY variant_count > 1
