WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY lower(strip_accents(company)), lower(strip_accents(location)),
            lower(strip_accents(industry)), total_laid_off,
            lower(strip_accents(percentage_laid_off)), lower(strip_accents(date)),
            lower(strip_accents(stage)), lower(strip_accents(country)), funds_raised_millions
        ORDER BY company, location, industry, percentage_laid_off, date, stage, country
    ) AS row_num
    FROM layoffs
), dated AS (
    SELECT total_laid_off,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                AND date NOT LIKE '%/0000'
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS date
    FROM numbered
    WHERE row_num = 1 AND (total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL)
)
SELECT
    strftime(date, '%Y-%m') AS month,
    sum(total_laid_off)::BIGINT AS tot_off,
    (sum(tot_off) OVER (ORDER BY month))::BIGINT AS rol_total
FROM dated
WHERE date IS NOT NULL
GROUP BY month
ORDER BY month
