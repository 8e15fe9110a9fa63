-- The labelled base table with active days and months, after the delivery and the revisions.
-- uses: merged_log AS current_log, revised_labels, tilt_counts, activity_span, frequency_table
SELECT t.*, minutes_played, activity_count, churn_yn, survival_time, frequency_days, frequency_months
FROM tilt_counts t
JOIN activity_span USING (actor_account_id)
JOIN frequency_table USING (actor_account_id)
JOIN revised_labels USING (actor_account_id)
