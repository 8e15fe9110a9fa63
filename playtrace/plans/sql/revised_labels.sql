-- The labels after each account's latest revision.
SELECT actor_account_id, churn_yn, survival_time, NULL::BIGINT AS revision_id
FROM churn_labels l
WHERE NOT EXISTS (SELECT 1 FROM label_revisions r WHERE r.actor_account_id = l.actor_account_id)
UNION ALL
SELECT actor_account_id, churn_yn, survival_time, revision_id
FROM label_revisions
WHERE actor_account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY actor_account_id ORDER BY revised_at DESC, revision_id DESC) = 1
    AND NOT withdrawn
