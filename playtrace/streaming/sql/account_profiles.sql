-- Each account's span, event count and active days and months.
-- uses: activity_span, frequency_table
SELECT * EXCLUDE (last_date) FROM activity_span JOIN frequency_table USING (actor_account_id)
