WITH split AS (
    SELECT line_id,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){9}') AS has_nine_fields,
        [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                ELSE field END, 'NULL')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM layoff_lines
    WHERE line_text IS DISTINCT FROM 'company,location,industry,total_laid_off,'
        || 'percentage_laid_off,date,stage,country,funds_raised_millions'
), checked AS (
    SELECT line_id,
        CASE WHEN has_nine_fields AND list_bool_and([
            coalesce(n, '') = ''
                OR (regexp_full_match(n, '-?[0-9]+') AND try_cast(n AS INT) NOTNULL)
            FOR n IN [f[4], f[9]]]) THEN f END AS f
    FROM split
)
SELECT line_id, f IS NOT NULL AS accepted, f[1] AS company, f[2] AS location, f[3] AS industry,
    try_cast(f[4] AS INT) AS total_laid_off, f[5] AS percentage_laid_off, f[6] AS date,
    f[7] AS stage, f[8] AS country, try_cast(f[9] AS INT) AS funds_raised_millions
FROM checked
