-- Each account's visits from a sign-in to the leave right after it.
-- uses: steps
SELECT actor_account_id, count(length) AS visit_count,
       coalesce(sum(length), 0)::BIGINT AS total_micros, max(length) AS longest_micros,
       count(*) FILTER (logname_en = 'SignIn' AND length IS NULL) AS unmatched_sign_ins,
       count(*) FILTER (logname_en = 'LeaveWorld' AND previous IS DISTINCT FROM 'SignIn')
           AS unmatched_leaves
FROM (
    SELECT actor_account_id, logname_en, lag(logname_en) OVER in_order AS previous,
           CASE WHEN logname_en = 'SignIn' AND lead(logname_en) OVER in_order = 'LeaveWorld'
                THEN epoch_us(lead(ts) OVER in_order) - epoch_us(ts) END AS length
    FROM steps
    WHERE logname_en IN ('SignIn', 'LeaveWorld')
    WINDOW in_order AS (PARTITION BY actor_account_id ORDER BY step)
)
GROUP BY actor_account_id
