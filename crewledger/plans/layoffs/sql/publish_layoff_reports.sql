WITH counts AS (
    SELECT
        1 AS layoff_overview,
        count(*) FILTER (regexp_full_match(percentage_laid_off, ' *[0-9.eE+-]+ *')
            AND try_cast(percentage_laid_off AS DECIMAL(38, 30)) = 1) AS full_shutdowns,
        count(DISTINCT row(lower(strip_accents(company)))) AS company_totals,
        count(DISTINCT row(year(date))) AS yearly_totals,
        count(DISTINCT date_trunc('month', date)) AS monthly_running_layoffs,
        count(*) AS industry_running_total,
        count(*) AS industry_share_all,
        count(industry) FILTER (total_laid_off IS NOT NULL) AS industry_share_known,
        count(DISTINCT row(lower(strip_accents(company)), year(date))) AS company_year_rank
    FROM layoff_archive
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME report VALUE row_count)
