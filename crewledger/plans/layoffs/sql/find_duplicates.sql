WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY lower(strip_accents(company)), lower(strip_accents(location)),
            lower(strip_accents(industry)), total_laid_off,
            lower(strip_accents(percentage_laid_off)), lower(strip_accents(date)),
            lower(strip_accents(stage)), lower(strip_accents(country)), funds_raised_millions
        ORDER BY company, location, industry, percentage_laid_off, date, stage, country
    ) AS row_num
    FROM layoffs
)
SELECT * FROM numbered WHERE row_num >= 2
