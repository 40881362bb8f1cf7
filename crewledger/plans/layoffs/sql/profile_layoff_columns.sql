WITH cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM layoffs)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
    (SELECT count(*) FROM layoffs) - count(cell) AS null_count,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
    count(*) FILTER (regexp_matches(cell, '^ +[^ ]|[^ ] +$')) AS padded_count,
    count(DISTINCT cell) AS distinct_exact,
    count(DISTINCT lower(strip_accents(cell))) AS distinct_folded,
    CASE WHEN column_type = 'VARCHAR' THEN max(length(cell))::INT END AS max_length
FROM (DESCRIBE layoffs) LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_type
