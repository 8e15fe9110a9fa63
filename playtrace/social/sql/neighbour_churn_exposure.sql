-- How many of each account's neighbours are labelled, and how many of them churned.
-- uses: neighbours, known_churn
SELECT n.actor_account_id, own.churn, count(*) AS neighbour_count,
       count(theirs.churn) AS labelled_neighbours,
       count(*) FILTER (theirs.churn = 1) AS churned_neighbours, avg(theirs.churn) AS churned_share
FROM neighbours n
LEFT JOIN known_churn own ON own.actor_account_id = n.actor_account_id
LEFT JOIN known_churn theirs ON theirs.actor_account_id = n.neighbour
GROUP BY n.actor_account_id, own.churn
