WITH delivery AS (
    SELECT trim(company, ' ') AS company, location, total_laid_off,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                AND date NOT LIKE '%/0000'
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS date
    FROM layoffs AS raw
    WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(strip_accents(raw.company)), lower(strip_accents(location)),
            lower(strip_accents(industry)), total_laid_off,
            lower(strip_accents(percentage_laid_off)), lower(strip_accents(raw.date)),
            lower(strip_accents(stage)), lower(strip_accents(country)), funds_raised_millions
        ORDER BY raw.company, location
    ) = 1
), stacked AS (
    SELECT company, location, total_laid_off, date, true AS is_archived FROM layoff_archive
    UNION ALL SELECT *, false FROM delivery
)
SELECT min(company) AS company, min(location) AS location, date,
    count(*) FILTER (is_archived) AS reports_before,
    (sum(total_laid_off) FILTER (is_archived))::BIGINT AS layoffs_before,
    count(*) FILTER (NOT is_archived) AS reports_after,
    (sum(total_laid_off) FILTER (NOT is_archived))::BIGINT AS layoffs_after
FROM stacked
WHERE company IS NOT NULL AND location IS NOT NULL AND date IS NOT NULL
GROUP BY lower(strip_accents(company)), lower(strip_accents(location)), date
HAVING reports_before > 0 AND reports_after > 0
