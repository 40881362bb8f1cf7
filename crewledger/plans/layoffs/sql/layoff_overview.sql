SELECT max(total_laid_off) AS max_total_laid_off, max(percentage_laid_off) AS max_percentage,
    min(date) AS first_date, max(date) AS last_date, sum(total_laid_off)::BIGINT AS grand_total
FROM layoff_archive
