SELECT
    strftime(date, '%Y-%m') AS month,
    sum(total_laid_off)::BIGINT AS tot_off,
    (sum(tot_off) OVER (ORDER BY month))::BIGINT AS rol_total
FROM layoff_archive
WHERE date IS NOT NULL
GROUP BY month
ORDER BY month
