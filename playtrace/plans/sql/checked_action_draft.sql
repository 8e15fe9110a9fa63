-- The draft of the action dictionary with the status of each entry.
-- uses: draft_records
SELECT *, CASE WHEN logid IS NULL OR logname_en IS NULL THEN 'invalid'
               WHEN count(*) OVER (PARTITION BY logid) > 1 THEN 'conflict'
               ELSE 'ok' END AS status
FROM (
    SELECT DISTINCT
           CASE WHEN regexp_full_match(cell['logID'], ' *[+-]?\d+ *')
                THEN try_cast(cell['logID'] AS INTEGER) END AS logid,
           cell['LogName_EN'] AS logname_en, cell['Log_Detail_Code'] AS log_detail_name
    FROM draft_records
    WHERE file_name = 'actions.csv'
)
