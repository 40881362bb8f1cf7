WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY lower(strip_accents(company)), lower(strip_accents(location)),
            lower(strip_accents(industry)), total_laid_off,
            lower(strip_accents(percentage_laid_off)), lower(strip_accents(date)),
            lower(strip_accents(stage)), lower(strip_accents(country)), funds_raised_millions
        ORDER BY company, location, industry, percentage_laid_off, date, stage, country
    ) AS row_num
    FROM layoffs
), survivors AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                AND date NOT LIKE '%/0000'
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS day,
        count(nullif(industry, '')) OVER (
            PARTITION BY lower(strip_accents(trim(company, ' ')))) AS donors
    FROM numbered
    WHERE row_num = 1
), counts AS (
    SELECT
        count(*) AS distinct_rows,
        (SELECT count(*) FROM layoffs) - count(*) AS deduplicate,
        count(*) FILTER (company <> trim(company, ' ')) AS trim_company,
        count(*) FILTER (lower(strip_accents(industry)) LIKE '%crypto%'
            AND industry <> 'Crypto') AS standardize_industry,
        count(*) FILTER (lower(strip_accents(country)) LIKE '%united%states%'
            AND country <> 'United States') AS standardize_country,
        count(date) - count(day) AS unreadable_date,
        count(*) FILTER (industry = '') AS blank_industry,
        count(company) FILTER (coalesce(industry, '') = '' AND donors > 0) AS backfill_industry,
        count(*) FILTER (total_laid_off IS NULL AND percentage_laid_off IS NULL) AS drop_unmeasured
    FROM survivors
)
SELECT step, rows_affected,
    distinct_rows - CASE WHEN step = 'drop_unmeasured' THEN rows_affected ELSE 0 END AS rows_left
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (distinct_rows)) INTO NAME step VALUE rows_affected)
