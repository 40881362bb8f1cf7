WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY lower(strip_accents(company)), lower(strip_accents(location)),
            lower(strip_accents(industry)), total_laid_off,
            lower(strip_accents(percentage_laid_off)), lower(strip_accents(date)),
            lower(strip_accents(stage)), lower(strip_accents(country)), funds_raised_millions
        ORDER BY company, location, industry, percentage_laid_off, date, stage, country
    ) AS row_num
    FROM layoffs
), standard AS (
    SELECT
        trim(company, ' ') AS company,
        location,
        CASE WHEN lower(strip_accents(industry)) LIKE '%crypto%' THEN 'Crypto'
            ELSE nullif(industry, '') END AS industry,
        total_laid_off,
        percentage_laid_off,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                AND date NOT LIKE '%/0000'
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS date,
        stage,
        CASE WHEN lower(strip_accents(country)) LIKE '%united%states%' THEN 'United States'
            ELSE country END AS country,
        funds_raised_millions
    FROM numbered
    WHERE row_num = 1
), cleaned AS (
    SELECT * REPLACE (
        CASE WHEN industry IS NULL AND company IS NOT NULL
            THEN min(industry) OVER (PARTITION BY lower(strip_accents(company)))
            ELSE industry END AS industry)
    FROM standard
    QUALIFY total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL
)
SELECT * FROM cleaned
