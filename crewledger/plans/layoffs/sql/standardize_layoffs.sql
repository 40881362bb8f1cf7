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
FROM layoffs
