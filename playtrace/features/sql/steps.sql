-- Each account's distinct actions in order; at equal times the leave comes last.
-- uses: timeline
SELECT *, row_number() OVER (
           PARTITION BY actor_account_id ORDER BY ts, logname_en = 'LeaveWorld', logname_en
       ) AS step
FROM (SELECT DISTINCT actor_account_id, ts, logname_en FROM timeline)
