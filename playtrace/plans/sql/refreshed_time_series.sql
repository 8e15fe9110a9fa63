-- The 28-day series of the merged log.
-- uses: merged_log AS current_log, time_series_table
SELECT * FROM time_series_table
