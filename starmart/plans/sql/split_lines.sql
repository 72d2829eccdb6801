-- The archive's lines. "fields" is null unless the line is a well-formed data line.
SELECT *,
       line_no <> 1 AND raw_line <> '' AS is_data,
       CASE WHEN is_data AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),){29}')
            THEN [
                nullif(
                    if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, '')), '\N'
                )
                FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
            ]
       END AS fields
FROM sheet_lines
