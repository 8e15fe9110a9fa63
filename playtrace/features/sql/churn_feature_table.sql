-- Tilt, activity, frequency and recency of every account.
-- uses: tilt_counts, activity_span, frequency_table, known_churn
SELECT t.*, minutes_played, activity_count, frequency_days, frequency_months,
       ((SELECT max(last_date) FROM activity_span) - last_date)::INTEGER AS idle_days, churn
FROM tilt_counts t
JOIN activity_span USING (actor_account_id)
JOIN frequency_table USING (actor_account_id)
LEFT JOIN known_churn USING (actor_account_id)
