-- The records of the dictionary drafts, each as a map from header name to cell.
WITH lines AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (
        SELECT file_name, regexp_extract_all(ltrim(decode(content), chr(65279)), '[^\r\n]+') AS lines
        FROM dictionary_files
    )
), split AS (
    SELECT file_name, number,
           [nullif(replace(regexp_replace(cell, '^"(.*)"$', '\1'), '""', '"'), '')
            FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
    FROM lines
)
SELECT file_name, map(header.cells, list_resize(record.cells, len(header.cells))) AS cell
FROM split record
JOIN split header USING (file_name)
WHERE header.number = 1 AND record.number > 1
