-- The log that the other statements read.
SELECT * FROM action_log
