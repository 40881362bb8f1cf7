SELECT *, count(*) OVER same AS copies
FROM layoffs
WINDOW same AS (
    PARTITION BY lower(strip_accents(company)), lower(strip_accents(industry)), total_laid_off,
        lower(strip_accents(percentage_laid_off)), lower(strip_accents(date))
    ORDER BY company, location NULLS FIRST, industry, percentage_laid_off, date,
        stage NULLS FIRST, country NULLS FIRST, funds_raised_millions NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER same = 1
