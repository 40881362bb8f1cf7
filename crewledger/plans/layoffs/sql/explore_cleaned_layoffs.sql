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
), reports AS (
    SELECT lower(strip_accents(company)) AS company, lower(strip_accents(industry)) AS industry,
        total_laid_off AS n, percentage_laid_off, date
    FROM cleaned
), controlled AS (
    SELECT 'layoff_overview' AS report, sum(n) AS value FROM reports
    UNION ALL SELECT 'full_shutdowns', n FROM reports
        WHERE regexp_full_match(percentage_laid_off, ' *[0-9.eE+-]+ *')
            AND try_cast(percentage_laid_off AS DECIMAL(38, 30)) = 1
    UNION ALL SELECT 'company_totals', sum(n) FROM reports GROUP BY company
    UNION ALL SELECT 'yearly_totals', sum(n) FROM reports GROUP BY year(date)
    UNION ALL SELECT 'monthly_running_layoffs', sum(sum(n)) OVER (ORDER BY last_day(date))
        FROM reports WHERE date IS NOT NULL GROUP BY last_day(date)
    UNION ALL SELECT 'company_year_rank',
        dense_rank() OVER (PARTITION BY year(date) ORDER BY sum(n) DESC NULLS LAST)
        FROM reports GROUP BY company, year(date)
    UNION ALL SELECT 'industry_running_total',
        sum(n) OVER (PARTITION BY industry ORDER BY date NULLS FIRST) FROM reports
    UNION ALL SELECT 'industry_share_all', sum(n) OVER (PARTITION BY industry) FROM reports
    UNION ALL SELECT 'industry_share_known', sum(n) OVER (PARTITION BY industry)
        FROM reports WHERE industry IS NOT NULL AND n IS NOT NULL
)
SELECT name AS report, count(report) AS row_count, sum(value)::DECIMAL(38, 0) AS control_total
FROM unnest(['layoff_overview', 'full_shutdowns', 'company_totals', 'yearly_totals',
    'monthly_running_layoffs', 'company_year_rank', 'industry_running_total',
    'industry_share_all', 'industry_share_known']) AS names(name)
LEFT JOIN controlled ON report = name
GROUP BY name
