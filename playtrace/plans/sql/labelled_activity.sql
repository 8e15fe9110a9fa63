-- The labelled base table with each account's active days and months.
-- uses: tilt_agg, frequency_table
SELECT * FROM tilt_agg JOIN frequency_table USING (actor_account_id)
