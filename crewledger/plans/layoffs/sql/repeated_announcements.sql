WITH flagged AS (
    SELECT *,
        row(lower(strip_accents(company)), lower(strip_accents(location)), total_laid_off)
            AS layoff,
        coalesce(date - lag(date) OVER (PARTITION BY layoff ORDER BY date) > 7, true) AS is_new
    FROM layoff_archive
    WHERE COLUMNS(['company', 'location', 'total_laid_off', 'date']) IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY layoff ORDER BY date) AS series
    FROM flagged
)
SELECT min(company) AS company, min(location) AS location, total_laid_off,
    min(date) AS first_date, max(date) AS last_date, count(*) AS reports,
    total_laid_off * (count(*) - 1) AS overcount
FROM numbered
GROUP BY layoff, total_laid_off, series
HAVING count(*) > 1
