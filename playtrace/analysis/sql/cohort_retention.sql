-- The share of each weekly cohort that is active in each later week.
-- uses: timeline
WITH weeks AS (
    SELECT *, min(week) OVER (PARTITION BY actor_account_id) AS cohort_week
    FROM (SELECT DISTINCT actor_account_id, date_trunc('week', date)::DATE AS week FROM timeline)
), grid AS (
    SELECT cohort_week, count(DISTINCT actor_account_id) AS cohort_size,
           unnest(generate_series(0, ((SELECT max(week) FROM weeks) - cohort_week) // 7)) AS later
    FROM weeks
    GROUP BY cohort_week
)
SELECT g.cohort_week, later::INTEGER AS weeks_later, cohort_size, count(w.week) AS active_count,
       active_count / cohort_size AS retention
FROM grid g
LEFT JOIN weeks w ON w.cohort_week = g.cohort_week AND w.week - w.cohort_week = 7 * later
GROUP BY g.cohort_week, later, cohort_size
