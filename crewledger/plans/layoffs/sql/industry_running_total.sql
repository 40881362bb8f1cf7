SELECT company, industry, date, total_laid_off,
    (sum(total_laid_off) OVER so_far)::BIGINT AS industry_running_total
FROM layoff_archive
WINDOW so_far AS (PARTITION BY lower(strip_accents(industry)) ORDER BY date NULLS FIRST)
