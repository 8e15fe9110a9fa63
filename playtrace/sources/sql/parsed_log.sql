-- Every log row with its time and numbers parsed; malformed text is null.
-- uses: current_log
SELECT *,
       CASE WHEN regexp_full_match(time, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *')
             AND ltrim(time, ' ') NOT LIKE '0000%'
            THEN try_cast(trim(time, ' ') AS TIMESTAMP) END AS ts,
       ts::DATE AS date,
       CASE WHEN regexp_full_match(logid, ' *[+-]?\d+ *')
            THEN try_cast(logid AS BIGINT) END AS action_number,
       CASE WHEN regexp_full_match(log_detail_code, ' *[+-]?\d+ *')
            THEN try_cast(log_detail_code AS BIGINT) END AS detail_number
FROM current_log
