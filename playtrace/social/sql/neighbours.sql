-- Each ordered pair of different accounts that share a link.
SELECT DISTINCT a.actor_account_id, b.actor_account_id AS neighbour
FROM (SELECT DISTINCT link_id, actor_account_id FROM action_log) a
JOIN (SELECT DISTINCT link_id, actor_account_id FROM action_log) b USING (link_id)
WHERE a.actor_account_id != b.actor_account_id
