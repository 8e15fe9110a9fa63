-- The log rows of listed actions.
-- uses: looked_up_log
SELECT * FROM looked_up_log WHERE logname_en IS NOT NULL
