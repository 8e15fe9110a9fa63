-- Each account's group of accounts that reach each other.
-- uses: neighbours
WITH RECURSIVE reach AS (
    SELECT actor_account_id, actor_account_id AS origin FROM action_log WHERE actor_account_id IS NOT NULL
    UNION
    SELECT neighbour, origin FROM reach JOIN neighbours USING (actor_account_id) WHERE origin < neighbour
)
SELECT actor_account_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY actor_account_id
