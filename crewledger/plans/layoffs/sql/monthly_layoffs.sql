SELECT strftime(date, '%Y-%m') AS month, count(*) AS reports, sum(total_laid_off)::BIGINT AS tot_off
FROM layoff_archive
WHERE date IS NOT NULL
GROUP BY month
ORDER BY month
