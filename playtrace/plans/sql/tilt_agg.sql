-- The labelled base table.
-- uses: tilt_counts, activity_span
SELECT t.*, minutes_played, activity_count, churn_yn, survival_time
FROM tilt_counts t
JOIN activity_span USING (actor_account_id)
JOIN churn_labels USING (actor_account_id)
