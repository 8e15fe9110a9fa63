-- Which action follows which.
-- uses: steps
SELECT a.logname_en AS from_action, b.logname_en AS to_action, count(*) AS transition_count,
       count(DISTINCT a.actor_account_id) AS account_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.logname_en) AS probability
FROM steps a
JOIN steps b ON b.actor_account_id = a.actor_account_id AND b.step = a.step + 1
GROUP BY a.logname_en, b.logname_en
