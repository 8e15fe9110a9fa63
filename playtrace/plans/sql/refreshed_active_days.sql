-- Ranked dates and frequency of the merged log.
-- uses: merged_log AS current_log, ranked_dates, frequency_table
SELECT * FROM ranked_dates JOIN frequency_table USING (actor_account_id)
