-- The share of bad events followed by a leave in the 168 hours before and after each patch.
-- uses: followed_triggers
SELECT patch_id, kinds.kind, released_at,
       coalesce(list_contains(changed_actions, kinds.action), false) AS changed,
       count(*) FILTER (ts < released_at) AS triggers_before,
       count(*) FILTER (ts < released_at AND followed) AS followed_before,
       followed_before / nullif(triggers_before, 0) AS rate_before,
       count(*) FILTER (ts >= released_at) AS triggers_after,
       count(*) FILTER (ts >= released_at AND followed) AS followed_after,
       followed_after / nullif(triggers_after, 0) AS rate_after,
       rate_after - rate_before AS rate_change,
       rate_change / nullif(sqrt(avg(followed::int) * (1 - avg(followed::int))
           * (1 / nullif(triggers_before, 0) + 1 / nullif(triggers_after, 0))), 0) AS z_score
FROM game_patches
JOIN (VALUES ('die', 'Die'), ('broke_item', 'ResultOfTransform'), ('lost_duel_pc', 'DuelEnd(PC)'),
             ('lost_duel_team', 'DuelEnd(Team)')) kinds(kind, action) ON released_at IS NOT NULL
LEFT JOIN followed_triggers bad ON bad.kind = kinds.kind
    AND ts >= released_at - INTERVAL 168 HOUR AND ts < released_at + INTERVAL 168 HOUR
GROUP BY patch_id, kinds.kind, released_at, changed
