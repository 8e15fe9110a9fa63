-- The distinct instants at which each account leaves.
-- uses: timeline
SELECT DISTINCT actor_account_id, ts AS leave_time FROM timeline WHERE logname_en = 'LeaveWorld'
