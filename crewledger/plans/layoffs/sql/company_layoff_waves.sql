WITH reports AS (
    SELECT company, lower(strip_accents(company)) AS firm, date, total_laid_off,
        date - lag(date) OVER (PARTITION BY lower(strip_accents(company)) ORDER BY date) AS pause
    FROM layoff_archive
    WHERE company IS NOT NULL AND date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 90) OVER (PARTITION BY firm ORDER BY date) AS wave
    FROM reports
), waves AS (
    SELECT firm, min(company) AS company, min(date) AS start, sum(total_laid_off) AS total
    FROM numbered
    GROUP BY firm, wave
)
SELECT min(company) AS company, count(*) AS waves, min(start) AS first_wave,
    max(start) AS latest_wave, max(total)::BIGINT AS largest_wave,
    sum(total)::BIGINT AS sum_of_layoffs
FROM waves
GROUP BY firm
HAVING count(*) > 1
