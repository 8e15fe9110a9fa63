-- The population stability index of each snapshot feature against the week before.
-- uses: weekly_feature_snapshots
WITH classes AS (
    SELECT cutoff, feature, CASE WHEN value = 0 THEN -1 ELSE floor(log2(value)) END AS class,
           count(*) AS accounts
    FROM (
        UNPIVOT weekly_feature_snapshots ON active_days, idle_days, leave_count, tilt_count
        INTO NAME feature VALUE value
    )
    GROUP BY ALL
), shares AS (
    SELECT cutoff, feature, now, before,
           (now + 0.5) / sum(now + 0.5) OVER comparison AS p,
           (before + 0.5) / sum(before + 0.5) OVER comparison AS q
    FROM (
        SELECT cutoff, feature, coalesce(a.accounts, 0) AS now, coalesce(b.accounts, 0) AS before
        FROM classes a
        FULL JOIN (SELECT * REPLACE (cutoff + 7 AS cutoff) FROM classes) b USING (cutoff, feature, class)
    )
    WINDOW comparison AS (PARTITION BY cutoff, feature)
)
SELECT cutoff, feature, sum(now)::BIGINT AS account_count, sum(before)::BIGINT AS previous_count,
       sum((p - q) * ln(p / q)) AS stability_index,
       CASE WHEN stability_index >= 0.25 THEN 'shifted' WHEN stability_index >= 0.1 THEN 'shifting'
            ELSE 'stable' END AS verdict
FROM shares
GROUP BY cutoff, feature
HAVING account_count > 0 AND previous_count > 0
