-- The distinct records of the log and the later delivery.
SELECT * EXCLUDE (source_file, received_at) FROM action_log
UNION
SELECT * EXCLUDE (source_file, received_at) FROM log_redelivery
