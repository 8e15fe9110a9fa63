-- The runs of three actions that lead into a leave.
-- uses: steps
SELECT a.logname_en AS first_action, b.logname_en AS second_action, c.logname_en AS third_action,
       count(*) AS run_count, count(*) FILTER (d.logname_en = 'LeaveWorld') AS leave_count,
       leave_count / run_count AS leave_rate
FROM steps a
JOIN steps b ON b.actor_account_id = a.actor_account_id AND b.step = a.step + 1
JOIN steps c ON c.actor_account_id = a.actor_account_id AND c.step = a.step + 2
LEFT JOIN steps d ON d.actor_account_id = a.actor_account_id AND d.step = a.step + 3
WHERE 'LeaveWorld' NOT IN (a.logname_en, b.logname_en, c.logname_en)
GROUP BY a.logname_en, b.logname_en, c.logname_en
HAVING leave_count > 0
