WITH split AS (
    SELECT file_name, line_no, line_text,
        [CASE WHEN field LIKE '"%' THEN field[2:-2] ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM layoff_lines
    WHERE line_text IS DISTINCT FROM 'company,location,industry,total_laid_off,'
        || 'percentage_laid_off,date,stage,country,funds_raised_millions'
), typed AS (
    SELECT *, [n IN ('', 'NULL') OR regexp_full_match(n, '-?[0-9]+') AND try_cast(n AS INT) NOTNULL
        FOR n IN f] AS is_int
    FROM split
), checked AS (
    SELECT file_name, line_no, CASE
        WHEN line_text IS NULL THEN 'no_text'
        WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'bad_quoting'
        WHEN len(f) != 9 THEN 'wrong_field_count'
        WHEN NOT is_int[4] THEN 'total_laid_off:bad_int'
        WHEN NOT is_int[9] THEN 'funds_raised_millions:bad_int' END AS reason
    FROM typed
)
SELECT file_name, count(*) - count(reason) AS accepted_lines, count(reason) AS rejected_lines,
    min(line_no) FILTER (reason NOTNULL) AS first_rejected_line,
    first(reason ORDER BY line_no, reason) FILTER (reason NOTNULL) AS first_reason
FROM checked
GROUP BY file_name
