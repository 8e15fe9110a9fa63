-- By first-day action, the newcomers that were back within seven days.
-- uses: timeline
WITH firsts AS (
    SELECT actor_account_id, min(date) AS first_date
    FROM timeline
    GROUP BY actor_account_id
    HAVING first_date + 7 <= (SELECT max(date) FROM timeline)
), newcomers AS (
    SELECT actor_account_id,
           bool_or(date BETWEEN first_date + 1 AND first_date + 7) AS returned,
           list(DISTINCT logname_en) FILTER (date = first_date) AS actions
    FROM firsts
    JOIN timeline USING (actor_account_id)
    GROUP BY actor_account_id
)
SELECT logname_en,
       count(*) AS newcomer_count,
       count(*) FILTER (returned) AS returned_count,
       returned_count / newcomer_count AS return_rate,
       ((SELECT count(*) FROM newcomers WHERE returned) - returned_count)
           / nullif((SELECT count(*) FROM newcomers) - newcomer_count, 0) AS others_rate
FROM (SELECT unnest(actions) AS logname_en, returned FROM newcomers)
GROUP BY logname_en
