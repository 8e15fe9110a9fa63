-- The draft of the code dictionary with the status of each entry.
-- uses: draft_records
SELECT *, CASE WHEN category IS NULL OR code IS NULL THEN 'invalid'
               WHEN count(*) OVER (PARTITION BY category, code) > 1 THEN 'conflict'
               ELSE 'ok' END AS status
FROM (
    SELECT DISTINCT cell['Category'] AS category,
           CASE WHEN regexp_full_match(cell['Code'], ' *[+-]?\d+ *')
                THEN try_cast(cell['Code'] AS INTEGER) END AS code,
           cell['Code_Description'] AS code_description
    FROM draft_records
    WHERE file_name = 'codes.csv'
)
