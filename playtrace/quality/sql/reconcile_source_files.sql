-- What decoding makes of each source file's rows.
-- uses: looked_up_log
SELECT source_file, count(*) AS raw_rows, count(*) FILTER (kept) AS kept_rows,
       count(*) FILTER (NOT kept) AS dropped_rows, count(code) AS decoded_rows,
       count(ts) FILTER (kept AND seq IS NOT NULL AND actor_account_id IS NOT NULL) AS usable_rows,
       min(ts) FILTER (kept) AS first_time, max(ts) FILTER (kept) AS last_time
FROM (SELECT *, logname_en IS NOT NULL AS kept FROM looked_up_log)
GROUP BY source_file
